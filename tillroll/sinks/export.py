"""CSV export of the stock table, as the stock pull-list delivers it.

The export is one CSV file with the header ``StockCode,Description,UnitPrice``,
CRLF line ends, quotes only around fields that need them (doubled inside),
NULL as an empty field and no trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import STOCK_ITEM_SCHEMA

EXPORT_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one CSV file holding ``df`` under a header line.

    One file is the deliverable, so the finished rows pass through one writer task;
    the stock table has one row per product and price, not per sale.
    """
    df.repartition(1).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType = STOCK_ITEM_SCHEMA) -> DataFrame:
    """Read an export back with its header, under the stock item schema."""
    opts = {k: v for k, v in EXPORT_OPTIONS.items() if k != "lineSep"}
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").csv(path)
