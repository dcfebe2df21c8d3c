"""Text must match to its last character; records and values of any size and line break survive.

All records, bodies and broken texts here are made up for the test.
"""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.schemas import TRANSACTION_SCHEMA
from tillroll.sinks import staging

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
LINE = "1,A,x,5,1/2/2026 3:04,1.0,7,UK\n"


def test_staged_values_keep_every_line_break(spark, scratch_dir):
    at = dt.datetime(2026, 1, 2, 3, 4)
    rows = [(str(i), "A", text, 1, at, 1.0, 7, "UK") for i, text in enumerate(["a\rb", "a\r\nb", "a\nb", "plain"])]
    staging.write_staged_csv(spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1), f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in staging.read_staged_csv(spark, f"{scratch_dir}/csv").collect()) == rows


@pytest.mark.parametrize("text", ["1/2/2026 3:04\n", "1/2/2026 3:04\r", "1/2/2026 3:04 "])
def test_strict_dates_end_with_the_minute(spark, text):
    row = spark.createDataFrame([(text,)], "d string").select(parse_invoice_date(F.col("d"), lenient=False)).first()
    assert row[0] is None
