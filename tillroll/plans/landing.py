"""Reports and jobs over the landing archives of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import checks, clean, profile, star
from tillroll.plans import jobs
from tillroll.schemas import CUSTOMERS_TABLE, FACT_TABLE, KEY, STOCK_TABLE
from tillroll.sinks import catalog
from tillroll.sources import archives, tables
from tillroll.workspace import new_run_id, reuse, staged, work_path


def ingest(spark: SparkSession, archives_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Accepted lines of the archives; unreadable records go to ``quarantine_path``."""
    accepted, quarantined = archives.ingest_archives(archives_df)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return accepted


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines from every CSV member of the landing archives.

    Records that do not parse are written to the archive quarantine with
    their archive path, record number and raw text.
    """
    return ingest(spark, tables.landing_archives(spark, tables_dir), work_path(spark, "quarantine", "archives"))


def refresh_from_archives(spark: SparkSession, archives_df: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Read the archives as one delivery, clean, gate and publish; return one row per archive.

    Columns: path, accepted and quarantined records, accepted ones that cleaning
    rejected, and first_keys, the line keys that no archive with an earlier path
    holds; their sum is the number of published order lines. A failed gate raises
    and leaves the published tables as they were.
    """
    accepted, quarantined = archives.ingest_archives(archives_df)
    unreadable = f"{root}/runs/{new_run_id()}/unreadable_records"
    quarantined.write.parquet(unreadable)
    jobs.full_refresh_job(spark, accepted, root, database)
    per_path = spark.read.parquet(unreadable).groupBy("path").agg(F.count("*").alias("quarantined"))
    figures = profile.clean_accounting(accepted).withColumnRenamed("src_file", "path")
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return staged(
        archives_df.select("path").distinct().join(figures, "path", "left").join(per_path, "path", "left").select(
            "path",
            count("raw_rows", "accepted"),
            count("quarantined", "quarantined"),
            count("rejected_rows", "rejected"),
            count("first_keys", "first_keys"),
        ),
        "archive-refresh",
    )


def archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily refresh from the landing archives; returns what each archive brought."""
    return refresh_from_archives(spark, tables.landing_archives(spark, tables_dir), work_path(spark, "archive_refresh"))


def missing_rows(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct ``rows`` that ``table`` lacks; NULL equals NULL.

    The rows are few beside the table, so the table is first reduced to those
    that they meet, which needs no shuffle of it where the rows can be broadcast.
    """
    return rows.subtract(table.select(*rows.columns).intersect(rows))


def merge_archives(spark: SparkSession, archives_df: DataFrame, root: str) -> DataFrame:
    """Add the archives' new lines to the published star tables; return what each table gained.

    Lines whose key is published already change nothing. A failed gate raises
    before any table changes. The order lines come last: until they are in, a
    rerun after a stop still takes their products and customers for new, and adds
    only what is missing.
    """
    run_id = new_run_id()
    own = f"{root}/runs/{run_id}"
    accepted, quarantined = archives.ingest_archives(archives_df)
    quarantined.write.parquet(f"{own}/unreadable_records")
    lines = jobs.run_cleaning(accepted, f"{own}/clean_lines", f"{own}/quarantine").clean
    jobs.validate_staged(lines, f"{own}/gate_report")

    facts = star.fact_orders(lines)
    # most published lines have no key of these archives; those are left out before anything is shuffled
    slots = staged(clean.marked_slots(facts.select(F.xxhash64(*KEY).alias("hash"))), "delivered-keys")
    published = clean.with_mark(spark.table(FACT_TABLE), slots).where("marked")
    new_keys = staged(missing_rows(facts, published), "new-keys")
    new = star.star_tables(lines.join(new_keys, list(KEY), "left_semi"))
    gained = []
    for name in (STOCK_TABLE, CUSTOMERS_TABLE, FACT_TABLE):
        before = spark.table(name).count()
        # an order line is its key
        added = new_keys if name == FACT_TABLE else staged(missing_rows(new[name], spark.table(name)), "new-rows")
        catalog.append_rows(spark, added, name, part=f"merge-{run_id}")
        gained.append((name, before, added.count(), spark.table(name).count()))
    return spark.createDataFrame(gained, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def merge_new_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star tables from the raw lines, then merge the landing archives into them."""
    jobs.star_load(spark, tables_dir)
    return merge_archives(spark, tables.landing_archives(spark, tables_dir), work_path(spark, "merge"))


def archive_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing CSV member's header against the declared columns."""
    return archives.header_status(archives.archive_members(tables.landing_archives(spark, tables_dir)))


def archive_inferred_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing CSV member and column, the inferred type and whether it drifts."""
    records = archives.archive_records(tables.landing_archives(spark, tables_dir))
    return archives.inferred_schema_drift(records)


def new_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines cleaned as the raw lines are: trimmed, parsed, one per key."""
    accepted, _ = archives.ingest_archives(tables.landing_archives(spark, tables_dir))
    return clean.clean_lines(accepted)


def new_lines_orphans(spark: SparkSession, tables_dir: str, clean_lines: DataFrame | None = None) -> DataFrame:
    """New archive lines whose product or customer is missing from the dimensions."""
    if clean_lines is None:
        clean_lines = clean.clean_lines(tables.invoice_lines(spark, tables_dir))
    published = star.star_tables(clean_lines)
    return checks.orphans(
        new_clean_lines(spark, tables_dir),
        {
            "StockCode": (published[STOCK_TABLE], "StockCode"),
            "CustomerID": (published[CUSTOMERS_TABLE], "CustomerID"),
        },
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh's data-quality report: gates, keys, lengths and orphans.

    Only the gate rows block a publish; the other rows report.
    """
    clean_lines = reuse(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    star_tables = star.star_tables(clean_lines)
    gates = checks.validate_transactions(clean_lines)
    keys = checks.primary_key_report(checks.check_primary_keys(star_tables))
    lengths = checks.length_report(checks.check_lengths(star_tables))
    orphans = checks.orphan_report(new_lines_orphans(spark, tables_dir, clean_lines))
    return gates.unionByName(keys).unionByName(lengths).unionByName(orphans)
