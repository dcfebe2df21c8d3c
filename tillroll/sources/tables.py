"""Reading the input tables of a data folder.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``. Reads declare nothing beyond the path, so Catalyst can
prune columns and push filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
LANDING_ARCHIVES = "landing_archives"
STOCK_SUBMISSIONS = "stock_submissions"


def table_path(tables_dir: str, name: str) -> str:
    """The path of table ``name`` in a data folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines as delivered, with ``src_file`` and ``src_line``."""
    return read_table(spark, tables_dir, INVOICE_LINES)


def landing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder listing: one row per ZIP archive with its bytes."""
    return read_table(spark, tables_dir, LANDING_ARCHIVES)


def stock_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged stock API requests with their raw JSON bodies."""
    return read_table(spark, tables_dir, STOCK_SUBMISSIONS)
