"""What the published tables forget when they are replaced: earlier product versions and missing invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import trim_text
from tillroll.operators.clean import first_row_order
from tillroll.workspace import staged

VERSION = ("Description", "UnitPrice")
#: Invoice numbers are dealt in ranges of this size, which bounds what one task sorts.
RANGE = 1 << 16


def product_versions(clean: DataFrame) -> DataFrame:
    """Which description and price each product code had from when until when.

    A code's version of a day is the pair on most of its lines, ties going to the
    first by description and price. It lasts until the code's next day with
    another pair; the last one has no ``valid_to``. Lines are counted before they
    meet by code, so even a code sold everywhere brings one row a day and pair.
    """
    pairs = clean.groupBy("StockCode", F.to_date("InvoiceDate").alias("day"), *VERSION).agg(F.count("*").alias("n"))
    most = F.min(F.struct(-F.col("n"), first_row_order(VERSION).alias("first"))).alias("most")
    daily = pairs.groupBy("StockCode", "day").agg(most).select("StockCode", "day", *(F.col(f"most.first.{c}").alias(c) for c in VERSION))
    by_day = Window.partitionBy("StockCode").orderBy("day")
    before = F.lag(F.struct(*VERSION)).over(by_day)
    starts = daily.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*VERSION)))
    until = F.lead("day").over(by_day)
    return starts.select("StockCode", F.col("day").alias("valid_from"), until.alias("valid_to"), *VERSION)


def invoice_number(invoice: Column) -> Column:
    """The digits of an invoice number as a number; null unless it is 1 to 18 digits after at most one letter."""
    return F.regexp_extract(invoice, r"\A[A-Za-z]?([0-9]{1,18})\z", 1).try_cast("bigint")


def invoice_number_gaps(orders: DataFrame, raw: DataFrame) -> DataFrame:
    """Each range of numbers missing between those of ``orders``: first_number, last_number, missing, delivered.

    ``delivered`` counts the missing numbers that ``raw`` holds: they arrived, but
    cleaning kept none of their lines. Numbers are searched range by range; what
    reaches over the edge of a range is completed from one row per range.
    """
    number = lambda df, invoice, kept: df.select(invoice_number(invoice).alias("number"), F.lit(kept).alias("kept")).where("number is not null")
    known = number(orders, F.col("InvoiceNo"), True).union(number(raw, trim_text("InvoiceNo"), False))
    known = known.groupBy("number").agg(F.max("kept").alias("kept")).withColumn("range", F.floor(F.col("number") / RANGE))
    earlier = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.coalesce(F.sum(F.when(~F.col("kept"), 1).otherwise(0)).over(earlier), F.lit(0))
    known = staged(known.withColumn("dropped", dropped), "invoice-numbers")

    kept = known.where("kept")
    by_number = Window.partitionBy("range").orderBy("number")
    kept = kept.withColumn("from", F.lag(F.struct("number", "dropped")).over(by_number))
    edges = known.groupBy("range").agg(
        F.max(F.when(F.col("kept"), F.struct("number", "dropped"))).alias("last"), F.sum(F.when(~F.col("kept"), 1).otherwise(0)).alias("total")
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0)))
    last = F.when(F.col("last").isNotNull(), F.struct(F.col("last.number").alias("number"), (F.col("last.dropped") + F.col("offset")).alias("dropped")))
    edges = edges.select("range", "offset", F.last(last, ignorenulls=True).over(before).alias("reached"))

    steps = kept.join(edges, "range")
    start = F.coalesce("from.number", "reached.number")
    dropped_before = F.coalesce(F.col("from.dropped") + F.col("offset"), F.col("reached.dropped"))
    steps = steps.select((start + 1).alias("first_number"), (F.col("number") - 1).alias("last_number"), (F.col("dropped") + F.col("offset") - dropped_before).alias("delivered"))
    missing = F.col("last_number") - F.col("first_number") + 1
    return steps.where(missing > 0).select("first_number", "last_number", missing.alias("missing"), "delivered")
