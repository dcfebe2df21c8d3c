"""Strict and lenient invoice-date rules on hand-picked texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_lenient, parse_strict

T = dt.datetime
CASES = [
    ("12/01/2010 08:26", T(2010, 12, 1, 8, 26), T(2010, 12, 1, 8, 26)),
    ("12/1/2010 8:26", T(2010, 12, 1, 8, 26), T(2010, 12, 1, 8, 26)),
    ("1/4/2011 10:00", T(2011, 1, 4, 10, 0), T(2011, 1, 4, 10, 0)),
    ("12/1/2010 8:26:59", None, T(2010, 12, 1, 8, 26)),
    ("12/1/2010 8:26 PM", None, T(2010, 12, 1, 8, 26)),
    (" 12/1/2010 8:26", None, T(2010, 12, 1, 8, 26)),
    ("\t12/1/2010 8:26", None, T(2010, 12, 1, 8, 26)),
    ("12/1/2010  8:26", None, T(2010, 12, 1, 8, 26)),
    ("12/1/2010 8:5", None, T(2010, 12, 1, 8, 5)),
    ("12/1/10 8:26", None, T(10, 12, 1, 8, 26)),
    ("2/29/2024 9:00", T(2024, 2, 29, 9, 0), T(2024, 2, 29, 9, 0)),
    ("2/29/2026 9:00", None, None),
    ("2/30/2011 9:00", None, None),
    ("13/1/2011 9:00", None, None),
    ("0/1/2011 9:00", None, None),
    ("12/1/2010 24:00", None, None),
    ("12/1/2010 23:60", None, None),
    ("2010-12-01 08:26", None, None),
    ("12/1/2010", None, None),
    ("00/00/0000 00:00", None, None),
    ("#VALUE!", None, None),
    ("", None, None),
    ("junk", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    rows = df.select("text", parse_strict("text").alias("s"), parse_lenient("text").alias("l")).collect()
    return {r["text"]: (r["s"], r["l"]) for r in rows}


@pytest.mark.parametrize("text,strict,lenient", CASES)
def test_date_rules(parsed, text, strict, lenient):
    assert parsed[text] == (strict, lenient)


def test_result_type_has_no_zone(spark):
    df = spark.createDataFrame([("1/2/2026 3:04",)], "text string").select(parse_lenient("text").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert df.select(F.hour("t"), F.minute("t")).first() == (3, 4)
