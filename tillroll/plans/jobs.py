"""The daily jobs: clean, validate, load and refresh, as functions over a data folder.

Jobs write what they own (staged lines, quarantined rows, published tables)
under the session's shared folder (see :mod:`tillroll.workspace`), then read
their results back from there. Reading back cuts the lineage, so a lost
executor costs a re-read of staged files, not a recomputation from raw
input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, checks, clean, history, keys, profile, sales, star, stock_items
from tillroll.schemas import FACT_TABLE, KEY, RAW_COLUMNS, STAR_COLUMNS, STOCK_TABLE, TRANSACTION_COLUMNS
from tillroll.sinks import catalog, export, jdbc, staging
from tillroll.sources import csv_blocks, tables
from tillroll.workspace import new_run_id, reuse, staged, work_path


def run_path(spark: SparkSession, name: str) -> str:
    """A folder of this run's own, so that runs at the same time never overwrite each other."""
    return work_path(spark, "runs", new_run_id(), name)


#: The published raw lines that refreshes start from once customers have been erased.
RAW_TABLE = "raw_lines"
#: The published history of the stock table.
VERSIONS_TABLE = "product_versions"
#: The published sketches of each day's customers.
DAILY_CUSTOMERS_TABLE = "daily_customers"


class AccountingError(RuntimeError):
    """Input rows do not equal clean plus rejected plus removed rows."""


@dataclass
class CleaningRun:
    """What one cleaning run wrote and measured."""

    clean: DataFrame
    quarantine: DataFrame
    null_profile_before: dict
    null_profile_after: dict
    input_rows: int
    clean_rows: int
    rejected_rows: int
    removed_duplicates: int


def _null_profile(df: DataFrame) -> dict:
    """Rows and NULLs per column."""
    return df.agg(F.count("*").alias("rows"), *profile.null_counts(df)).first().asDict()


#: Column of the staged files that counts the delivered rows of each line key.
ROWS_OF_KEY = "rows_of_key"


def run_cleaning(raw: DataFrame, staged_path: str, quarantine_path: str) -> CleaningRun:
    """Clean raw lines into a staged table and quarantine the rejected rows.

    The lines are parsed once. The quarantine keeps every rejected row as delivered
    with its failing key columns. All counts come from the input and the written
    tables, so task retries cannot distort them. The run checks that input rows
    equal clean plus rejected plus removed duplicates and raises
    :class:`AccountingError` otherwise.
    """
    spark = raw.sparkSession
    lines = raw.select(*[c for c in RAW_COLUMNS if c in raw.columns])
    checked = staged(clean.checked_lines(lines), "checked-lines")
    kept = checked.where("NOT rejected").select(*TRANSACTION_COLUMNS)
    columns = [*TRANSACTION_COLUMNS, ROWS_OF_KEY]
    clean.dedup_rare_repeats(kept, rows_as=ROWS_OF_KEY).select(*columns).write.mode("overwrite").parquet(staged_path)
    rejected_lines = checked.where("rejected").select("delivered.*", clean.missing_key_columns().alias("reasons"))
    rejected_lines.write.mode("overwrite").parquet(quarantine_path)

    written, quarantine = spark.read.parquet(staged_path), spark.read.parquet(quarantine_path)
    clean_rows, removed = written.agg(F.count("*"), F.coalesce(F.sum(F.col(ROWS_OF_KEY) - 1), F.lit(0))).first()
    before, rejected = _null_profile(lines), _null_profile(quarantine.select(*lines.columns))
    after = {c: 0 if c in KEY else n - rejected[c] for c, n in before.items()}
    input_rows, rejected_rows = before.pop("rows"), rejected["rows"]
    after.pop("rows")
    if input_rows != clean_rows + rejected_rows + removed:
        raise AccountingError(
            f"{input_rows} input rows != {clean_rows} clean + {rejected_rows} rejected + {removed} removed"
        )
    return CleaningRun(
        clean=written.select(*TRANSACTION_COLUMNS),
        quarantine=quarantine,
        null_profile_before=before,
        null_profile_after=after,
        input_rows=input_rows,
        clean_rows=clean_rows,
        rejected_rows=rejected_rows,
        removed_duplicates=removed,
    )


def clean_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines of a data folder; return the staged clean lines.

    Writes the staged table and the quarantine under the shared folder.
    """
    run = run_cleaning(
        tables.invoice_lines(spark, tables_dir),
        run_path(spark, "clean_lines"),
        run_path(spark, "quarantine"),
    )
    return run.clean


def staged_clean_lines_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, country and product sales, all read from one staged clean table."""
    return sales.sales_by_group(clean_and_quarantine(spark, tables_dir))


def run_raw_key_first_cleaning(raw: DataFrame, staged_path: str) -> tuple[DataFrame, dict, dict]:
    """Raw-key-first cleaning: key filter, dedup on raw keys, then parse.

    Writes the staged lines (replacing earlier output) and returns them read
    back, with the NULL profiles before and after the raw key filter.
    """
    lines = raw.select(*[c for c in RAW_COLUMNS if c in raw.columns])
    present = profile.raw_key_present(KEY)
    for k in ("InvoiceNo", "StockCode", "InvoiceDate"):
        present = present & (F.col(k) != F.lit(""))
    filtered = lines.filter(present)
    staged = clean.raw_key_first_clean(filtered.drop("src_file", "src_line"))
    staged.write.mode("overwrite").parquet(staged_path)
    out = raw.sparkSession.read.parquet(staged_path)
    return out, _null_profile(lines), _null_profile(filtered)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning in raw-key-first order (filter and dedup before parsing); returns the staged lines."""
    staged, _, _ = run_raw_key_first_cleaning(
        tables.invoice_lines(spark, tables_dir), run_path(spark, "raw_key_first")
    )
    return staged


def validate_staged(staged: DataFrame, report_path: str | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Run the three gates on staged lines, write the report, then enforce it.

    The report is written (when a path is given) before enforcement, so a
    failed run still leaves its measures behind.
    """
    report = checks.validate_transactions(staged)
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
        report = staged.sparkSession.read.parquet(report_path)
    if raise_on_failure:
        checks.enforce(report)
    return report


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report for the staged lines of raw-key-first cleaning.

    That order leaves NULL dates and repeated keys, so the gates fail here;
    the report is returned either way and the failure is the gate's verdict.
    """
    staged = clean_transactions(spark, tables_dir)
    report_path = run_path(spark, "gate_report")
    try:
        return validate_staged(staged, report_path)
    except checks.ValidationError:
        return spark.read.parquet(report_path)


def load_star(spark: SparkSession, clean_lines: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Split clean lines into the star tables, publish them, return their row counts."""
    tables_out = star.star_tables(clean_lines)
    locations = catalog.publish_tables(spark, tables_out, root, database)
    counts = [(name, spark.read.parquet(loc).count()) for name, loc in locations.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines, publish the three star tables and count them."""
    clean_lines = clean_and_quarantine(spark, tables_dir)
    return load_star(spark, clean_lines, work_path(spark, "published"))


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish which description and price each product code had from when until when; returns the table."""
    versions = history.product_versions(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    catalog.publish_tables(spark, {VERSIONS_TABLE: versions}, work_path(spark, "published"))
    return spark.table(VERSIONS_TABLE)


def distinct_customers_any_period(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """Estimated distinct customers of the periods of each length that end on each day.

    Publishes one sketch per day and answers from those; other periods can be
    answered from the same table with :func:`approx.customers_of_periods`.
    """
    daily = approx.daily_customers(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    catalog.publish_tables(spark, {DAILY_CUSTOMERS_TABLE: daily}, work_path(spark, "published"))
    return approx.customers_of_periods(spark.table(DAILY_CUSTOMERS_TABLE), lengths)


def key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of the clean lines and of each star table."""
    lines = clean_and_quarantine(spark, tables_dir)
    star_tables = {name: staged(df, name) for name, df in star.star_tables(lines).items()}
    return keys.key_report({"clean_lines": lines, **star_tables})


def full_refresh_job(spark: SparkSession, raw: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Clean, gate and publish; publish nothing unless every gate passes.

    Returns the gate report. A failed gate raises before any table changes.
    """
    return refresh_tables(spark, raw, root, database)[1]


def refresh_tables(spark: SparkSession, raw: DataFrame, root: str, database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The staged clean lines and the gate report of one refresh, see :func:`full_refresh_job`."""
    own = f"{root}/runs/{new_run_id()}"
    run = run_cleaning(raw, f"{own}/clean_lines", f"{own}/quarantine")
    report = validate_staged(run.clean, f"{own}/gate_report")
    load_star(spark, run.clean, f"{root}/published", database)
    return run.clean, report


def refresh_from_deliveries(spark: SparkSession, path: str, root: str, database: str | None = None) -> DataFrame:
    """The daily refresh from the delivered CSV files under ``path``; returns the clean lines of this run.

    Large files are read in several pieces. Records that do not fit the declared
    columns are quarantined with their file and original text, rejected rows
    with their reasons. A failed gate raises and leaves the published tables as
    they were; a rerun gives the same tables.
    """
    accepted, unreadable = csv_blocks.read_deliveries(spark, path)
    unreadable.write.parquet(f"{root}/runs/{new_run_id()}/unreadable_records")
    return refresh_tables(spark, accepted, root, database)[0]


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily refresh over a data folder's raw lines; returns the gate report."""
    return full_refresh_job(spark, tables.invoice_lines(spark, tables_dir), work_path(spark, "refresh"))


def table_sizes(raw: DataFrame) -> dict[str, int]:
    """How many rows a refresh from ``raw`` keeps in each of its tables; nothing is written."""
    row = lambda name: F.count_distinct(F.struct(*STAR_COLUMNS[name])).alias(name)
    distinct = [name for name in STAR_COLUMNS if name != FACT_TABLE]
    kept = clean.clean_lines(raw).agg(F.count("*").alias("clean_lines"), F.count("*").alias(FACT_TABLE), *(row(name) for name in distinct))
    return {RAW_TABLE: raw.count(), "quarantine": clean.rejected_lines(raw).count(), **kept.first().asDict()}


def erase_from_tables(
    spark: SparkSession, raw: DataFrame, customer_ids: Sequence[int], root: str, database: str | None = None
) -> DataFrame:
    """Refresh all tables from ``raw`` without the lines of some customers; returns each table's rows before and after.

    The remaining raw lines become the table ``raw_lines``; start later refreshes
    and erasures from it, and the customers stay away. Lines without a customer
    and repeated lines are kept. This job never writes an erased line, so one that
    stops leaves none behind, and running it again ends with the same tables.

    Folders that earlier jobs wrote are not removed here. Those that the replaced
    tables read until now are listed in ``replaced_folders`` of this run's folder,
    for whoever owns the storage to remove.
    """
    before = table_sizes(raw)
    run_id = new_run_id()
    own = f"{root}/runs/{run_id}"
    named = {name: f"{database}.{name}" if database else name for name in (RAW_TABLE, *STAR_COLUMNS)}
    replaced = [(t, catalog.table_location(spark, name)) for t, name in named.items() if spark.catalog.tableExists(name)]
    spark.createDataFrame(replaced, "table_name string, folder string").write.parquet(f"{own}/replaced_folders")

    others = raw.where(F.col("CustomerID").isNull() | ~F.col("CustomerID").isin(list(customer_ids)))
    location = catalog.write_version(others, f"{root}/published", RAW_TABLE, run_id)
    run = run_cleaning(spark.read.parquet(location), f"{own}/clean_lines", f"{own}/quarantine")
    validate_staged(run.clean, f"{own}/gate_report")
    published = load_star(spark, run.clean, f"{root}/published", database)
    catalog.point_table(spark, named[RAW_TABLE], location)

    after = {RAW_TABLE: run.input_rows, "clean_lines": run.clean_rows, "quarantine": run.rejected_rows}
    after |= {r.table_name: r.row_count for r in published.collect()}
    sizes = [(name, before[name], before[name] - rows, rows) for name, rows in after.items()]
    return spark.createDataFrame(sizes, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def erase_customers(spark: SparkSession, tables_dir: str, customer_ids: Sequence[int] = (14000,)) -> DataFrame:
    """Erase customers from all that the refresh of a data folder keeps, see :func:`erase_from_tables`."""
    return erase_from_tables(spark, tables.invoice_lines(spark, tables_dir), customer_ids, work_path(spark, "refresh"))


def staging_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage clean lines as headerless CSV and read them back by position."""
    path = run_path(spark, "clean_lines_csv")
    staging.write_staged_csv(clean.clean_lines(tables.invoice_lines(spark, tables_dir)), path)
    return staging.read_staged_csv(spark, path)


def stock_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stock table as one CSV file with a header and read it back."""
    path = run_path(spark, "stock_pull_list")
    stock = star.dim_stock(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    export.export_csv(stock, path)
    return export.read_export(spark, path)


DERBY_URL = "jdbc:derby:memory:tillroll;create=true"
DERBY_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
# The in-process database serialises concurrent inserts into one table, so
# one writer per table is fastest there; a server database takes parallel
# writers (leave ``writers`` unset).
DERBY_WRITERS = 1


def publish_jdbc(
    tables_out: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    doubles_as_text: bool = False,
    writers: int | None = None,
) -> DataFrame:
    """Overwrite each table in the database, then count what it holds.

    ``doubles_as_text`` stores double columns as their exact decimal text
    and casts them back on read, for databases (such as Derby) whose DOUBLE
    cannot hold NaN.
    """
    spark = next(iter(tables_out.values())).sparkSession
    counts = []
    for name, df in tables_out.items():
        jdbc.write_jdbc(df, url, name, properties, num_partitions=writers, doubles_as_text=doubles_as_text)
        back = jdbc.read_jdbc(spark, url, name, properties, schema=df.schema if doubles_as_text else None)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_jdbc_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star tables to an in-process database and count them back.

    The three tables come from one checkpoint of the clean lines, so the
    single writer per table never narrows the cleaning itself.
    """
    clean_lines = reuse(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    return publish_jdbc(
        star.star_tables(clean_lines), DERBY_URL, DERBY_PROPERTIES, doubles_as_text=True, writers=DERBY_WRITERS
    )


STOCK_DERBY_URL = "jdbc:derby:memory:tillroll-stock;create=true"


def database_stock_table(spark: SparkSession, tables_dir: str, parts: int = 8) -> DataFrame:
    """Load the stock table into a database, insert accepted API items, read it all in ``parts`` pieces at once."""
    stock = star.dim_stock(clean.clean_lines(tables.invoice_lines(spark, tables_dir)))
    items = stock_items.accepted_items(tables.stock_submissions(spark, tables_dir)).select(*stock.columns)
    for rows, append in ((stock, False), (items, True)):
        jdbc.write_jdbc(
            rows, STOCK_DERBY_URL, STOCK_TABLE, DERBY_PROPERTIES,
            num_partitions=DERBY_WRITERS, doubles_as_text=True, append=append, piece_column="piece",
        )
    return jdbc.read_jdbc(spark, STOCK_DERBY_URL, STOCK_TABLE, DERBY_PROPERTIES, stock.schema, "piece", parts)


def ensure_stock_table(spark: SparkSession, tables_dir: str) -> None:
    """Build and publish the stock table where none exists yet."""
    if not spark.catalog.tableExists(STOCK_TABLE):
        stock = star.dim_stock(clean.clean_large_table(tables.invoice_lines(spark, tables_dir)))
        catalog.publish_tables(spark, {STOCK_TABLE: stock}, work_path(spark, "published"))


def stock_item_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted API items to the published stock table, quarantine the rest.

    Returns the accepted items. Existing stock rows, earlier appends included,
    are never changed; only where no stock table exists yet is one built.
    """
    ensure_stock_table(spark, tables_dir)
    root = run_path(spark, "stock_api")
    submissions = tables.stock_submissions(spark, tables_dir)
    accepted = stock_items.accepted_items(submissions)
    accepted.write.mode("overwrite").parquet(f"{root}/accepted")
    accepted = spark.read.parquet(f"{root}/accepted")
    stock_items.rejected_requests(submissions).write.mode("overwrite").parquet(f"{root}/rejected")
    catalog.append_rows(spark, accepted, STOCK_TABLE, part=f"batch-{new_run_id()}")
    return accepted
