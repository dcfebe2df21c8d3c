"""Gaps between invoice numbers that lie ranges apart, and prices that come back."""

import datetime as dt

from tillroll.operators import history


def test_gaps_reach_over_ranges(spark):
    orders = ["1", "A3", "C70000", "70001", "900000", "word", "12345678901234567890"]
    raw = [*orders, " 2", "5", "65535", "65536", "65537", "300000", "x400000", "999999", None]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "InvoiceNo string")
    found = history.invoice_number_gaps(frame(orders), frame(raw))
    expected = [(2, 2, 1, 1), (4, 69_999, 69_996, 4), (70_002, 899_999, 829_998, 2)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert history.invoice_number_gaps(frame(orders).limit(0), frame(raw)).count() == 0


def test_a_price_that_comes_back_starts_a_new_version(spark):
    day = lambda d: dt.datetime(2026, 1, d, 9)
    nan = float("nan")
    lines = [("A", day(1), "MUG", 1.0), ("A", day(2), "MUG", 2.0), ("A", day(2), "MUG", 1.0), ("A", day(3), "MUG", 2.0), ("A", day(5), "MUG", 1.0)]
    lines += [("B", day(1), None, nan), ("B", day(4), None, nan), ("B", day(6), "CUP", None)]
    clean = spark.createDataFrame(lines, "StockCode string, InvoiceDate timestamp_ntz, Description string, UnitPrice double")
    found = sorted((r[0], r[1].day, r[2] and r[2].day, r[3]) for r in history.product_versions(clean).collect())
    assert found == [("A", 1, 3, "MUG"), ("A", 3, 5, "MUG"), ("A", 5, None, "MUG"), ("B", 1, 6, None), ("B", 6, None, "CUP")]
