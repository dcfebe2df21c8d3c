"""Cleaning of raw invoice lines.

Cleaning normalises text, parses the invoice date, rejects lines that miss a
key column and keeps one deterministic row per line key. Every step is a
column expression or a grouped aggregate, so Catalyst fuses the per-row work
into one codegen stage ahead of the single shuffle on the line key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_prefix, from_prefix, parse_invoice_date
from tillroll.functions.text import trim_text
from tillroll.schemas import KEY, TRANSACTION_COLUMNS, TRIMMED_COLUMNS
from tillroll.workspace import staged

# Name of the column that keeps the invoice date text exactly as delivered.
RAW_DATE = "raw_invoice_date"
_PREFIX = "_invoice_date_prefix"


def _derive(pre: DataFrame, columns: list[Column]) -> DataFrame:
    # The derived columns come out of a generator over one struct per row.
    # Catalyst does not push filters through a generator, so later checks
    # on these columns read them instead of re-evaluating the date parse
    # once per filter term, and the regex in ``pre`` runs once per row.
    return pre.select(F.inline(F.array(F.struct(*columns))))


def normalise(raw: DataFrame, lenient: bool = True, keep_raw_date: bool = False) -> DataFrame:
    """Trim the text columns and parse ``InvoiceDate`` into ``timestamp_ntz``.

    Other columns (such as ``src_file`` and ``src_line``) pass through
    unchanged. With ``keep_raw_date`` the delivered date text is kept in
    ``raw_invoice_date``.
    """
    first: list[Column] = []
    for name in raw.columns:
        if name == "InvoiceDate":
            if keep_raw_date:
                first.append(F.col(name).alias(RAW_DATE))
            first.append(date_prefix(trim_text(name), lenient=lenient, trimmed=True).alias(_PREFIX))
        elif name in TRIMMED_COLUMNS:
            first.append(trim_text(name).alias(name))
        else:
            first.append(F.col(name))
    pre = raw.select(*first)
    out: list[Column] = []
    for name in raw.columns:
        if name == "InvoiceDate":
            if keep_raw_date:
                out.append(F.col(RAW_DATE))
            out.append(from_prefix(F.col(_PREFIX)).alias(name))
        else:
            out.append(F.col(name))
    return _derive(pre, out)


def has_key(key: Sequence[str] = KEY) -> Column:
    """True when none of the key columns is NULL."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def missing_key_columns(key: Sequence[str] = KEY) -> Column:
    """The names of the NULL key columns of a row, in key order."""
    flags = F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in key])
    return F.filter(flags, lambda x: x.isNotNull())


def checked_key_column(name: str) -> Column:
    """A key column as cleaning sees it: trimmed, and the date parsed."""
    if name == "InvoiceDate":
        return parse_invoice_date(trim_text(name))
    if name in TRIMMED_COLUMNS:
        return trim_text(name)
    return F.col(name)


def with_reasons(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Raw rows as delivered plus ``reasons``: key columns NULL once checked.

    A row is kept by cleaning exactly when its ``reasons`` list is empty.
    """
    checked = {}
    first: list[Column] = [F.col(c) for c in raw.columns]
    for k in key:
        alias = f"_checked_{k}"
        if k == "InvoiceDate":
            first.append(date_prefix(trim_text(k), trimmed=True).alias(alias))
            checked[k] = from_prefix(F.col(alias))
        else:
            first.append(checked_key_column(k).alias(alias))
            checked[k] = F.col(alias)
    reasons = F.filter(
        F.array(*[F.when(checked[k].isNull(), F.lit(k)) for k in key]), lambda x: x.isNotNull()
    )
    return _derive(raw.select(*first), [*[F.col(c) for c in raw.columns], reasons.alias("reasons")])


def kept_lines(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Normalised lines that carry every key column, before dedup.

    A raw NULL in a key column always rejects the line, so that cheap test
    runs first, where Spark pushes it into the scan; the full check on the
    trimmed and parsed values follows.
    """
    return normalise(raw.filter(has_key(key))).filter(has_key(key))


def rejected_lines(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Lines that cleaning rejects, with the delivered text and the failing keys.

    Columns: the input columns as delivered, then ``reasons``, the names of
    the key columns that are NULL after trimming and date parsing.
    """
    return with_reasons(raw, key).filter(F.size("reasons") > 0)


def checked_lines(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The lines of :func:`kept_lines` and of :func:`rejected_lines` together, parsed once.

    Columns: the normalised transaction columns, ``rejected``, and ``delivered``,
    the input columns of a rejected line as they came.
    """
    lines = normalise(raw.select(*TRANSACTION_COLUMNS, F.struct(*raw.columns).alias("delivered")))
    rejected = ~has_key(key)
    return lines.select(*TRANSACTION_COLUMNS, rejected.alias("rejected"), F.when(rejected, F.col("delivered")).alias("delivered"))


def first_row_order(columns: Sequence[str] = ("Description", "UnitPrice", "Country")) -> Column:
    """A struct whose minimum is the first row by ``columns`` ascending, NULLs last.

    Spark orders text by code point and NaN above every number, so only the
    NULL placement needs the explicit ``isNull`` flags.
    """
    fields: list[Column] = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(f"_{c}_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dedup_first(
    lines: DataFrame,
    key: Sequence[str] = KEY,
    order: Sequence[str] = ("Description", "UnitPrice", "Country"),
    rows_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending with NULLs last.

    The pick is a grouped ``min`` over an ordering struct, so no group is
    ever gathered into a list. Line keys rarely repeat, so a map-side
    partial aggregate would sort every row for almost no reduction: the
    lines are hash-partitioned on the key first and aggregated once after
    that single shuffle. ``rows_as`` adds a column with each key's number of
    rows.
    """
    carried = [c for c in lines.columns if c not in key]
    picked = F.min(F.struct(first_row_order(order).alias("o"), *[F.col(c) for c in carried]))
    out = lines.repartition(*key).groupBy(*key).agg(picked.alias("_first"), F.count("*").alias("_rows"))
    counted = [F.col("_rows").alias(rows_as)] if rows_as else []
    return out.select(*key, *[F.col("_first")[c].alias(c) for c in carried], *counted)


#: Slots that tell hashes of keys apart; one bit each, 16 MB in all.
SLOTS = 1 << 27


def marked_slots(hashes: DataFrame) -> DataFrame:
    """The slots of the column ``hash`` as one row per 64 slots, at most 2 million."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    return hashes.select(F.shiftright(slot, 6).alias("_word"), bit.alias("bit")).groupBy("_word").agg(F.bit_or("bit").alias("_bits"))


def slots_of_repeats(lines: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The marked slots of keys that occur again in ``lines``; only a hash of each key is shuffled."""
    # a set number of partitions is never merged: hashes are small when shuffled, but large when counted
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = lines.select(F.xxhash64(*key).alias("hash")).repartition(partitions, "hash").groupBy("hash").agg(F.count("*").alias("n"))
    return marked_slots(hashes.where("n > 1"))


def with_mark(lines: DataFrame, slots: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``lines`` with ``marked``: whether the slot of a line's key is marked. Nothing is shuffled."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    bit = slot.bitwiseAND(63).cast("int").alias("_bit")
    placed = lines.withColumn("hash", F.xxhash64(*key)).select(*lines.columns, F.shiftright(slot, 6).alias("_word"), bit)
    is_set = F.coalesce(F.call_function("shiftright", F.col("_bits"), F.col("_bit")).bitwiseAND(1), F.lit(0)) == 1
    return placed.join(F.broadcast(slots), "_word", "left").select(*lines.columns, is_set.alias("marked"))


def dedup_rare_repeats(lines: DataFrame, key: Sequence[str] = KEY, rows_as: str | None = None) -> DataFrame:
    """The rows of :func:`dedup_first` for a large table whose keys seldom repeat.

    ``lines`` are read three times, so they should be written before. Only a hash of
    each key is shuffled, to mark the slots of those that occur again. Lines in other
    slots are the only ones of their key and stay where they are; the rest, with
    a few that share a slot by chance, goes through :func:`dedup_first`.
    """
    placed = with_mark(lines, staged(slots_of_repeats(lines, key), "repeated-keys"), key)
    several = dedup_first(placed.where("marked").drop("marked"), key, rows_as=rows_as)
    counted = [F.lit(1).cast("long").alias(rows_as)] if rows_as else []
    return placed.where("NOT marked").select(*lines.columns, *counted).unionByName(several)


def clean_lines(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Clean lines: normalised, with every key column present, one row per key.

    The result has the eight transaction columns in file order.
    """
    kept = kept_lines(raw.select(*TRANSACTION_COLUMNS), key)
    return dedup_first(kept, key).select(*TRANSACTION_COLUMNS)


def clean_large_table(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_lines`, by way of written lines: less is shuffled, but the call starts Spark jobs."""
    kept = staged(kept_lines(raw.select(*TRANSACTION_COLUMNS)), "kept-lines")
    return dedup_rare_repeats(kept).select(*TRANSACTION_COLUMNS)


def raw_key_first_clean(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Raw-key-first cleaning: key filter and dedup on the raw text, then parse.

    Rows with a NULL or empty raw key column are dropped and one row is kept
    per distinct raw key (compared exactly). Only then is the date parsed and
    text trimmed, so the output can hold NULL dates and repeated keys, such
    as two spellings of one time.
    """
    present = F.lit(True)
    for k in key:
        c = F.col(k)
        present = present & c.isNotNull()
        if dict(raw.dtypes)[k] == "string":
            present = present & (c != F.lit(""))
    kept = raw.select(*TRANSACTION_COLUMNS).filter(present)
    return normalise(dedup_first(kept, key)).select(*TRANSACTION_COLUMNS)
