"""Approximate summaries that run in one cheap pass over clean lines.

They use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
Both combine map-side, so every group, however hot, is reduced to a small
sketch per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_number
from tillroll.schemas import KEY

# Relative standard deviation asked of HyperLogLog++. At 1% the stated 5%
# bound for per-day customers is five standard deviations away, and small
# counts are exact in the sketch's sparse mode.
DISTINCT_RSD = 0.01
# The line-key estimate is one number over all lines: five standard deviations stay within 2%.
LINE_KEYS_RSD = 0.004

# Base-2 logarithm of the slots of a stored daily sketch: a standard error of 0.8% in at most 16 KB a day.
DAILY_SKETCH_SLOTS = 14

# GK accuracy for quantiles: the rank error is at most n / accuracy, far
# inside the 1% rank bound the price report promises.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per invoice day, an estimate of its distinct customers."""
    return clean.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_est")
    )


def approx_price_quantiles_by_product(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product code: priced lines, and approximate median and 90th percentile."""
    priced = clean.filter(is_number("UnitPrice"))
    return priced.groupBy("StockCode").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("UnitPrice", 0.5, accuracy).alias("p50"),
        F.percentile_approx("UnitPrice", 0.9, accuracy).alias("p90"),
    )


def approx_frequent_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes carrying at least ``share`` of all clean lines, with counts.

    Counts per code are exact map-side combined sums, which also meet the
    estimate's error bound. The total is a scalar subquery, so no row is
    joined or broadcast to compare against it.
    """
    total = clean.select(F.count("*")).scalar()
    per_code = clean.groupBy("StockCode").agg(F.count("*").alias("lines"))
    return per_code.filter(F.col("lines") >= total * F.lit(share)).select(
        "StockCode", F.col("lines").cast("double").alias("lines_est")
    )


def approx_distinct_line_keys(kept: DataFrame, key: Sequence[str] = KEY, rsd: float = LINE_KEYS_RSD) -> DataFrame:
    """Kept rows and an estimate of their distinct line keys, without a shuffle on the key."""
    return kept.agg(
        F.count("*").alias("kept_rows"),
        F.approx_count_distinct(F.struct(*key), rsd).cast("double").alias("distinct_keys_est"),
    )


def daily_customers(clean: DataFrame) -> DataFrame:
    """Per invoice day, a mergeable sketch of its distinct customers, to be stored."""
    return clean.groupBy(F.to_date("InvoiceDate").alias("day")).agg(F.hll_sketch_agg("CustomerID", DAILY_SKETCH_SLOTS).alias("customers"))


def customers_of_periods(daily: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Per day of ``daily`` and length, the estimated distinct customers of the ``days`` days ending on ``last_day``.

    ``daily`` is what :func:`daily_customers` gives. The days are cut into blocks as
    long as the period. A period then is the start of one block and the end of the
    block before, and both are running merges, so each estimate merges two sketches,
    however long the period.
    """
    number = F.unix_date("day")
    periods = []
    for days in dict.fromkeys(lengths):
        block = F.floor(number / days)
        by_day = Window.partitionBy("block").orderBy("day")
        to_end = Window.partitionBy("block").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = lambda rows: F.hll_union_agg("customers").over(rows)
        blocks = daily.withColumn("block", block)
        starts = blocks.select("day", "block", merged(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("start"))
        # The period's first day that has lines; one row a day, so a single task sorts them.
        first = F.min("day").over(Window.orderBy(number).rangeBetween(1 - days, 0))
        ends = blocks.select(F.col("day").alias("first"), F.col("block").alias("first_block"), merged(to_end).alias("end"))
        reached = starts.join(daily.select("day", first.alias("first")), "day").join(ends, "first")
        whole = F.when(F.col("block") == F.col("first_block"), F.col("start")).otherwise(F.hll_union("start", "end"))
        estimate = F.hll_sketch_estimate(whole).cast("double")
        periods.append(reached.select(F.col("day").alias("last_day"), F.lit(days).alias("days"), estimate.alias("customers_est")))
    return reduce(DataFrame.union, periods)
