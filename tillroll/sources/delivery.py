"""Reading delivered CSV files and published tables.

Delivered files are CSV with a header. Quoted fields use doubled quotes, so
a description such as ``7" TIN, RED`` stays one value. The encoding and
quoted line breaks are options. Reading with a declared schema never infers
types. Rows whose cells do not fit the schema keep their text in a
corrupt-record column, so they can be quarantined instead of silently
turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import RAW_SCHEMA, TRANSACTION_COLUMNS

CORRUPT_RECORD = "_corrupt_record"

# The delivered columns, all as text, in file order.
DELIVERED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS])

# The delivered columns with their declared types; the date stays text.
DELIVERED_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in TRANSACTION_COLUMNS])


def read_delivery_inferred(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """Delivered CSV with column names from the header and types inferred from the text.

    Inference reads the data once more before the query runs, and it can
    drift (``001`` becomes ``1``); prefer :func:`read_delivery_declared`.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_delivery_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType = DELIVERED_SCHEMA,
    header: bool = True,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Delivered CSV read by position under a declared schema.

    Adds ``_corrupt_record``: the row's original text when a cell does not
    parse as its declared type (that cell is NULL), else NULL. With
    ``header`` the header line is skipped; it is not checked against the
    schema here (see the header check of the archive reader).
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_RECORD, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("header", str(header).lower())
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .csv(path)
    )


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that parsed, without the corrupt-record column, and rows that did not."""
    good = df.filter(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)
    bad = df.filter(F.col(CORRUPT_RECORD).isNotNull())
    return good, bad


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """A whole published table from the catalog, in no particular order."""
    return spark.table(name)


def rename_positional(df: DataFrame, names: Sequence[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """Name the columns by position."""
    return df.toDF(*names)


def sort_by_invoice(df: DataFrame) -> DataFrame:
    """Rows ordered by invoice number as text, NULLs first."""
    return df.orderBy(F.asc_nulls_first("InvoiceNo"))
