"""Staging CSV and the stock export keep every value through a round trip."""

import datetime as dt
import math
import os

from tillroll.schemas import STOCK_ITEM_SCHEMA, TRANSACTION_SCHEMA
from tillroll.sinks import export, staging

T = dt.datetime(2026, 3, 4, 5, 6)
ROWS = [
    ("500001", "10001", '7" TIN, RED', 1, T, 1.5, 1, "France"),
    ("500002", "10002", "LINE\nBREAK", -2, T, float("nan"), 2, "Café  land"),
    ("500003", "10003", None, 3, None, None, None, None),
    ("500004", "10004", "  inner  spaces  ", 4, T, 0.0, 4, "É"),
    ("500005", "10005", '""', 5, T, -1e7, 5, ","),
]


def _norm(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_staging_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, TRANSACTION_SCHEMA)
    path = os.path.join(scratch_dir, "staged")
    staging.write_staged_csv(df, path)
    staging.write_staged_csv(df, path)
    back = staging.read_staged_csv(spark, path)
    assert _norm(back.collect()) == _norm(df.collect())
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert not fh.readline().startswith("InvoiceNo")


def test_export_is_one_file_with_header_and_crlf(spark, scratch_dir):
    rows = [("10001", '12" TALL, RED', 1.5), ("10002", None, 1e7), ("10003", "PLAIN", None)]
    df = spark.createDataFrame(rows, STOCK_ITEM_SCHEMA)
    path = os.path.join(scratch_dir, "export")
    export.export_csv(df.repartition(3), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), "rb") as fh:
        data = fh.read()
    assert data.startswith(b"StockCode,Description,UnitPrice\r\n")
    assert b'"12"" TALL, RED"' in data
    assert sorted(export.read_export(spark, path).collect()) == sorted(df.collect())
