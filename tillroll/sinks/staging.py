"""Headerless CSV staging of clean lines, and its read-back by position.

The staging format is plain CSV without a header. Writing and reading use
the same options so the round trip is lossless: doubled quotes escape
quotes, quoted fields may hold commas and line breaks, leading and trailing
spaces are kept, NULL is an empty unquoted field and timestamps keep
seconds. Every task writes its own part file, so staging never funnels
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import TRANSACTION_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

CSV_OPTIONS: dict[str, str] = {
    "header": "false",
    "sep": ",",
    # stated, or the reader takes a carriage return inside the first value for it
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Replace the contents of ``path`` with ``df`` as headerless CSV part files."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Read staged CSV by position under the declared schema.

    ``multiLine`` lets quoted fields span lines. Cells that do not parse
    become NULL (permissive mode); no type is inferred.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
