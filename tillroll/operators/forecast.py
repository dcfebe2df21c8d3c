"""Forecasts of the units that each product will sell."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import starts_with_c
from tillroll.workspace import staged

#: Units are forecast for periods of this many days.
PERIOD_DAYS = 28
#: Each period counts this much as the one after it.
DECAY = 0.85
#: The forecasts are scaled by how they did in this many periods before.
CHECKED_PERIODS = 3


def _level(period: int) -> Column:
    """The weighted mean of a product's units in ``period`` and all earlier periods; period 0 is the latest."""
    age = F.col("period") - period
    return F.coalesce(F.sum(F.when(age >= 0, F.col("units") * F.pow(F.lit(DECAY), age))), F.lit(0.0)) * (1 - DECAY)


def _scale(first: int) -> Column:
    """By how much the levels must be multiplied to fit the periods that followed them, from period ``first`` back."""
    periods = range(first, first + CHECKED_PERIODS)
    fit = sum((F.sum(F.col(f"level_{p + 1}") * F.col(f"units_{p}")) for p in periods), F.lit(0.0))
    size = sum((F.sum(F.pow(f"level_{p + 1}", F.lit(2))) for p in periods), F.lit(0.0))
    return F.coalesce(F.try_divide(fit, size), F.lit(1.0))


def demand_forecast(clean: DataFrame, last_day: datetime.date = datetime.date(2026, 12, 31)) -> DataFrame:
    """Units of each product code in the 28 days up to ``last_day``, forecast for them, and forecast for the next 28 days.

    ``actual`` are the units sold, ``backtest`` what would have been forecast
    before that period, and ``forecast`` what follows it. Cancellations, returns
    and later lines do not count. A product's level is the mean of its earlier
    periods, recent ones weighing more. All levels are scaled by one factor,
    fitted to the three latest periods known at that time: what sold well by
    chance tends to sell less afterwards. Lines are summed by code and period
    before anything else, so a popular code is as small as any other.
    """
    age = F.date_diff(F.lit(last_day), F.to_date("InvoiceDate"))
    sold = clean.where((F.col("Quantity") > 0) & ~starts_with_c("InvoiceNo") & (age >= 0))
    periods = sold.groupBy("StockCode", F.floor(age / PERIOD_DAYS).alias("period")).agg(F.sum("Quantity").alias("units"))
    units = [F.coalesce(F.sum(F.when(F.col("period") == p, F.col("units"))), F.lit(0)).alias(f"units_{p}") for p in range(CHECKED_PERIODS + 1)]
    levels = [_level(p).alias(f"level_{p}") for p in range(CHECKED_PERIODS + 2)]
    products = staged(periods.groupBy("StockCode").agg(*units, *levels), "product-levels")
    now, before = products.agg(_scale(0), _scale(1)).first()
    return products.select(
        "StockCode",
        F.col("units_0").alias("actual"),
        (F.col("level_1") * before).alias("backtest"),
        (F.col("level_0") * now).alias("forecast"),
    )
