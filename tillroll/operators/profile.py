"""Profiles of raw invoice lines: NULL counts, failing keys, repeats and previews.

All profiles are aggregates or filters that Spark computes in a single pass
over the scan, with partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_lenient, parse_strict
from tillroll.functions.text import trim_text
from tillroll.operators.clean import kept_lines, missing_key_columns, normalise, rejected_lines, with_reasons
from tillroll.schemas import KEY


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """One ``bigint`` NULL count per column, named after the column.

    NaN and empty text are values, not NULLs.
    """
    cols = list(columns) if columns is not None else df.columns
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]


def raw_key_present(key: Sequence[str] = KEY) -> Column:
    """True when no key column holds a raw NULL (no trimming)."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def null_profile(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """NULL counts per column before and after dropping rows with a NULL key.

    One aggregate pass produces both rows: the 'after' counts are the same
    counts restricted to rows whose raw key columns are all present.
    """
    present = raw_key_present(key)
    cols = raw.columns
    agg = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"b_{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c).isNull() & present).alias(f"a_{i}") for i, c in enumerate(cols)],
    )
    before = F.struct(F.lit("before").alias("stage"), *[F.col(f"b_{i}").alias(c) for i, c in enumerate(cols)])
    after = F.struct(F.lit("after").alias("stage"), *[F.col(f"a_{i}").alias(c) for i, c in enumerate(cols)])
    return agg.select(F.inline(F.array(before, after)))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (NaN and empty text are values)."""
    return df.filter(F.col(column).isNull())


def null_key_rows(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Raw lines with a NULL key column: one row per line and NULL column.

    Lines delivered twice under the same ``src_file`` and ``src_line`` are
    identical copies and are listed once.
    """
    flagged = raw.filter(~raw_key_present(key)).select(
        F.explode(missing_key_columns(key)).alias("null_column"), *[F.col(c) for c in raw.columns]
    )
    return flagged.distinct()


def duplicate_groups(kept: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Line keys held by more than one row, with their row counts."""
    return kept.groupBy(*key).count().filter(F.col("count") > 1)


def key_group_stats(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row: key groups, groups holding repeats and rows beyond the first.

    ``groupBy`` compares NULLs as equal, so rows with NULL key parts group
    together.
    """
    counts = rows.groupBy(*key).count()
    return counts.agg(
        F.count("*").alias("groups"),
        F.count_if(F.col("count") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count") - 1)), F.lit(0)).cast("long").alias(
            "surplus_rows"
        ),
    )


def raw_violation_counts(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One-row summary of missing keys, unreadable dates, repeats and survivors.

    ``total_rows = rejected_rows + surplus_rows + clean_rows`` holds by
    construction: kept rows split into one survivor per key and the surplus.
    """
    trimmed_date = trim_text("InvoiceDate")
    raw_side = raw.agg(
        F.count("*").alias("total_rows"),
        F.count_if(~raw_key_present(key)).alias("null_key_rows"),
        F.count_if(F.col("InvoiceDate").isNotNull() & parse_lenient(trimmed_date).isNull()).alias("bad_date_rows"),
    )
    # One scalar subquery carries all three key-group figures, so the
    # grouping of kept rows runs once.
    stats = key_group_stats(kept_lines(raw.select(*key)), key)
    kept = stats.select(F.struct("groups", "duplicate_groups", "surplus_rows")).scalar()
    return raw_side.select(
        "total_rows",
        "null_key_rows",
        "bad_date_rows",
        (F.col("total_rows") - kept["groups"] - kept["surplus_rows"]).alias("rejected_rows"),
        kept["duplicate_groups"].alias("duplicate_groups"),
        kept["surplus_rows"].alias("surplus_rows"),
        kept["groups"].alias("clean_rows"),
    )


def reject_reasons(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every rejected raw line once, with its delivered date text and failing keys."""
    rejected = rejected_lines(raw.select(*key, "src_file", "src_line"), key)
    return rejected.select(
        "src_file", "src_line", F.col("InvoiceDate").alias("raw_invoice_date"), "reasons"
    ).distinct()


def date_parse_audit(raw: DataFrame) -> DataFrame:
    """How each distinct raw date text parses under the strict and lenient rules.

    Texts are counted first, so the parsers run once per distinct text.
    """
    texts = raw.filter(F.col("InvoiceDate").isNotNull()).groupBy(F.col("InvoiceDate").alias("raw_text")).count()
    return texts.select(
        "raw_text",
        F.col("count").alias("rows"),
        parse_strict("raw_text").alias("strict"),
        parse_lenient("raw_text").alias("lenient"),
    )


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines by invoice number (NULLs first), then delivery order.

    ``orderBy`` followed by ``limit`` plans as a top-k per task plus one
    merge of ``n`` rows per task, never a full sort.
    """
    return raw.orderBy(F.asc_nulls_first("InvoiceNo"), F.asc("src_file"), F.asc("src_line")).limit(n)


def first_keys_per_file(kept: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """For each delivered file, the line keys whose earliest kept row it holds.

    Line keys rarely repeat, so the rows are dealt by key first: combining them
    before the shuffle would hold a whole input split in memory for nothing.
    """
    first = kept.repartition(*key).groupBy(*key).agg(F.min(F.struct("src_file", "src_line")).alias("first"))
    return first.groupBy(F.col("first.src_file").alias("src_file")).agg(F.count("*").alias("first_keys"))


def clean_accounting(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per delivered file: raw rows, distinct lines, rejects, kept rows and first keys.

    Summing ``first_keys`` over files gives the number of clean lines.
    """
    checked = kept_lines(raw.select(*key, "src_file", "src_line"), key)
    # 64 neighbouring line numbers share one group, in which each is one bit
    block, bit = F.expr("shiftright(src_line, 6)").alias("block"), F.expr("shiftleft(1L, cast(src_line & 63 as int))")
    blocks = (
        with_reasons(raw.select(*key, "src_file", "src_line"), key)
        .groupBy("src_file", block)
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(bit).alias("lines"),
            F.count_if(F.size("reasons") > 0).alias("rejected"),
        )
    )
    files = blocks.groupBy("src_file").agg(
        F.sum("rows").alias("raw_rows"),
        F.coalesce(F.sum(F.bit_count("lines")), F.lit(0)).alias("distinct_lines"),
        F.sum("rejected").alias("rejected_rows"),
    )
    firsts = first_keys_per_file(checked, key)
    return files.join(firsts, "src_file", "left").select(
        "src_file",
        "raw_rows",
        "distinct_lines",
        "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows")).alias("kept_rows"),
        F.coalesce(F.col("first_keys"), F.lit(0)).alias("first_keys"),
    )


def cross_file_duplicates(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Line keys delivered in two or more distinct files, with the files and rows.

    Groups are line keys, which repeat only a handful of times, so the
    per-key file list stays small.
    """
    kept = kept_lines(raw.select(*key, "src_file"), key)
    grouped = kept.groupBy(*key).agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set("src_file")).alias("files"),
    )
    return grouped.filter(F.size("files") >= 2).select(*key, "files", "rows")


def late_lines(raw: DataFrame, min_days: int = 1) -> DataFrame:
    """Lines whose invoice day is at least ``min_days`` before their file's day.

    The file day is the ``YYYY-MM-DD`` date in the last part of ``src_file``;
    the invoice day comes from the cleaning date rule, and ``InvoiceNo`` is
    reported as delivered. Identical repeats of a line are listed once.
    """
    delivered = raw.select("src_file", "src_line", F.col("InvoiceNo").alias("_delivered_no"), "InvoiceDate")
    parsed = normalise(delivered)
    last_part = F.substring_index("src_file", "/", -1)
    file_day = F.try_to_date(F.regexp_extract(last_part, "(\\d{4}-\\d{2}-\\d{2})", 1), "yyyy-MM-dd")
    lines = parsed.select(
        "src_file",
        "src_line",
        F.col("_delivered_no").alias("InvoiceNo"),
        F.to_date("InvoiceDate").alias("invoice_day"),
        file_day.alias("file_day"),
    ).withColumn("days_late", F.datediff("file_day", "invoice_day"))
    return lines.filter(F.col("days_late") >= F.lit(min_days)).distinct()


def quarantine_summary(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rejected lines per delivered file and combination of failing key columns."""
    reasons = reject_reasons(raw, key)
    return reasons.groupBy("src_file", "reasons").agg(F.count_distinct("src_line").alias("lines")).select(
        "src_file", "reasons", F.array_join("reasons", ",").alias("reason_key"), "lines"
    )
