"""Search for the column sets that identify a table's rows."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows per column in which repeats are looked for before the whole table is counted.
PROBE_ROWS = 1_000
#: Sets that the probe leaves are tried on one value in so many, and at last on all.
SHARES = (64, 8, 1)


def repeated_sets(rows: DataFrame, sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those of ``sets`` in whose columns two rows agree, found in one pass.

    Values compare as in GROUP BY: null equals null and NaN equals NaN. Every row is
    counted once for each set, which suits few rows.
    """
    if not sets:
        return set()
    columns = list(dict.fromkeys(c for s in sets for c in s))
    counts = rows.groupingSets([[F.col(c) for c in s] for s in sets], *(F.col(c) for c in columns))
    counts = counts.agg(F.grouping_id().alias("left_out"), F.count("*").alias("n"))
    found = {r.left_out for r in counts.where("n > 1").select("left_out").distinct().collect()}
    left_out = lambda s: sum(1 << k for k, c in enumerate(reversed(columns)) if c not in s)
    return {s for s in sets if left_out(s) in found}


def repeated_sets_by_hash(rows: DataFrame, sets: list[tuple[str, ...]], shares: int = 1) -> set[tuple[str, ...]]:
    """What :func:`repeated_sets` finds, for many rows and sets that hardly repeat.

    Only a hash per row and set is shuffled. The rows of one repeated hash of each
    set then show whether they really agree. With ``shares`` only one hash value in
    so many is looked at: what is found holds, but rare repeats may be missed.
    """
    if not sets:
        return set()
    # null leaves a hash as it is, so whether a value is null is hashed too; the generator makes each column's hash once a row
    columns = {c: F.xxhash64(c, F.isnull(c)).alias(f"hash of {c}") for c in rows.columns}
    with_hashes = rows.select(F.inline(F.array(F.struct(*rows.columns, *columns.values()))))
    hashes = [F.xxhash64(*(F.col(f"`hash of {c}`") for c in s)) for s in sets]
    hashed = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), h.alias("hash")) for k, h in enumerate(hashes))))
    hashed = with_hashes.select(hashed.alias("of")).select("of.*").where(F.pmod("hash", F.lit(shares)) == 0)
    # most hashes occur once, so counting them before the shuffle would only cost memory
    counts = hashed.repartition("k", "hash").groupBy("k", "hash").count().where("count > 1")
    one = {r.k: r.hash for r in counts.groupBy("k").agg(F.min("hash").alias("hash")).collect()}
    if not one:
        return set()
    suspects = with_hashes.where(reduce(Column.__or__, (hashes[k] == h for k, h in one.items())))
    found = repeated_sets(suspects, [sets[k] for k in one])
    # different values with one hash prove nothing; all rows do
    return found if shares > 1 else found | repeated_sets(rows, [sets[k] for k in one if sets[k] not in found])


def _probe(table: DataFrame) -> DataFrame:
    """A bounded choice of rows that often agree: for each column, rows holding a few of its values."""
    shares = max(1, table.count() // PROBE_ROWS)
    return reduce(DataFrame.union, (table.where(F.pmod(F.xxhash64(c), F.lit(shares)) == 0).limit(PROBE_ROWS) for c in table.columns))


def smallest_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """Every set of columns that identifies the rows of ``table`` and stops doing so without any one of them.

    Sets are tried by size; those that contain a known key are skipped. Two rows that
    agree prove a set to be no key wherever they are found, so most sets fail on a few
    rows or on a small share of their values, and only the rest is counted over the
    whole table. A table of at most one row is identified by each single column, one
    with repeated rows by nothing.
    """
    keys: list[tuple[str, ...]] = []
    # Rows of the probe may be chosen for several columns; numbering them tells copies from repeats.
    numbered = table.withColumn("row_number_in_table", F.monotonically_increasing_id())
    probe = _probe(numbered).dropDuplicates(["row_number_in_table"]).select(*table.columns).checkpoint()
    for size in range(1, len(table.columns) + 1):
        sets = [s for s in combinations(table.columns, size) if not any(set(k) <= set(s) for k in keys)]
        failed = repeated_sets(probe, sets)
        for shares in SHARES:
            failed |= repeated_sets_by_hash(table, [s for s in sets if s not in failed], shares)
        keys += [s for s in sets if s not in failed]
    return keys


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_columns and null_rows of every smallest key of every table.

    ``null_rows`` counts the rows with a null in the key, which a primary key does not
    allow. The tables are read several times and should be written ones.
    """
    found = []
    for name, table in tables.items():
        keys = smallest_keys(table)
        if keys:
            holes = [F.count_if(F.greatest(F.lit(False), *(F.col(c).isNull() for c in k))) for k in keys]
            found += [(name, ",".join(k), n) for k, n in zip(keys, table.agg(*(h.alias(str(i)) for i, h in enumerate(holes))).first(), strict=True)]
    return next(iter(tables.values())).sparkSession.createDataFrame(found, "table_name string, key_columns string, null_rows long")
