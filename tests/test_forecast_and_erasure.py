"""Forecasts of units, and erasing customers from all tables of the refresh."""

import datetime

import compare
import pytest
from pyspark.sql import functions as F

from tillroll.operators import clean, forecast, star
from tillroll.plans import jobs, reports
from tillroll.schemas import FACT_TABLE
from tillroll.sources import tables


def test_forecasts_beat_the_period_before_and_use_no_later_lines(spark):
    lines = reports.reused_clean_lines(spark, compare.tables_dir("sf0.01"))
    last_day = datetime.date(2026, 12, 31)
    now = {r.StockCode: r for r in forecast.demand_forecast(lines, last_day).collect()}
    earlier = {r.StockCode: r for r in forecast.demand_forecast(lines, last_day - datetime.timedelta(days=28)).collect()}
    assert all(r.forecast == pytest.approx(now[code].backtest) for code, r in earlier.items())
    assert all(r.backtest == 0 for code, r in now.items() if code not in earlier)
    error = lambda guess: [abs(guess(code) - r.actual) for code, r in now.items()]
    own, zero = error(lambda code: now[code].backtest), error(lambda code: 0)
    repeated = error(lambda code: earlier[code].actual if code in earlier else 0)
    assert sum(own) < sum(repeated) and sum(e * e for e in own) <= 0.8 * sum(e * e for e in zero)


def test_forecast_without_lines(spark):
    lines = reports.clean_lines(spark, compare.tables_dir("odd"))
    assert forecast.demand_forecast(lines.where("false")).count() == 0
    only = lines.limit(1).withColumns({"Quantity": F.lit(7), "InvoiceNo": F.lit("1"), "InvoiceDate": F.lit("2026-12-30").cast("timestamp_ntz")})
    assert [tuple(r)[1:3] for r in forecast.demand_forecast(only).collect()] == [(7, 0.0)]


def test_erased_customers_do_not_come_back(spark, scratch_dir, monkeypatch):
    raw = tables.invoice_lines(spark, compare.tables_dir("odd"))
    ids = [r[0] for r in raw.where("CustomerID is not null").groupBy("CustomerID").count().orderBy(F.desc("count"), "CustomerID").take(2)]
    others = raw.where(F.col("CustomerID").isNull() | ~F.col("CustomerID").isin(ids))
    want = star.star_tables(clean.clean_lines(others))

    def same_tables():
        assert compare.diff(spark.table("erased.raw_lines").collect(), others.collect()) == ""
        for name, rows in want.items():
            assert compare.diff(spark.table(f"erased.{name}").collect(), rows.collect()) == "", name

    first = jobs.erase_from_tables(spark, raw, ids[:1], scratch_dir, "erased")
    assert all(r.rows_before == r.rows_removed + r.rows_after for r in first.collect())
    jobs.erase_from_tables(spark, spark.table("erased.raw_lines"), ids[1:], scratch_dir, "erased")
    same_tables()
    unknown = jobs.erase_from_tables(spark, spark.table("erased.raw_lines"), [-1], scratch_dir, "erased").collect()
    assert {r.rows_removed for r in unknown} == {0}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # made up: the job stops before the last table changes
        patch.setattr(jobs.catalog, "point_table", lambda spark, name, location: (_ for _ in ()).throw(InterruptedError))
        jobs.erase_from_tables(spark, raw, ids, scratch_dir, "erased")
    jobs.erase_from_tables(spark, raw, ids, scratch_dir, "erased")
    same_tables()
    # all runs but the first one replace tables, also the one that stopped
    replaced = spark.read.parquet(f"{scratch_dir}/runs/*/replaced_folders")
    assert replaced.where(F.col("table_name") == FACT_TABLE).count() == 4
