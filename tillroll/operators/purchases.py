"""What customers buy and give back: segments, matched cancellations, products bought together.

A purchase line has a positive quantity and an invoice number that does not
start with C; a cancelled line has a negative quantity and one that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import price_cents
from tillroll.functions.text import starts_with_c
from tillroll.schemas import KEY
from tillroll.workspace import staged


def purchase_lines(clean: DataFrame) -> DataFrame:
    return clean.where((F.col("Quantity") > 0) & ~starts_with_c("InvoiceNo"))


def fifth_bounds(table: DataFrame, column: str) -> list[str]:
    """The up to four values above which a row lies in the next fifth of ``table``, as text.

    A value's fifth follows from how many rows have a smaller one. Rows are
    counted per value and then per sorted range of values, so no task sorts the
    whole table.
    """
    ranges = table.groupBy(column).count().repartitionByRange(column).withColumn("range", F.spark_partition_id())
    ranges = staged(ranges, "value-ranges")
    sizes = ranges.groupBy("range").agg(F.sum("count").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("range")) - F.col("rows")
    starts = sizes.select("range", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    up_to = F.col("before") + F.sum("count").over(Window.partitionBy("range").orderBy(column))
    reached = ranges.join(starts, "range").select(column, "count", "total", up_to.alias("up_to"))
    passed = F.floor(5 * F.col("up_to") / F.col("total")) - F.floor(5 * (F.col("up_to") - F.col("count")) / F.col("total"))
    bounds = reached.where((passed > 0) & (F.col("up_to") < F.col("total")))
    return [row[0] for row in bounds.select(F.col(column).cast("string"), F.explode(F.sequence(F.lit(1), passed.cast("int")))).collect()]


def customer_segments(clean: DataFrame) -> DataFrame:
    """Per customer: last purchase, invoices, value in cents, and a score from 1 to 5 for each.

    A score is 1 plus the whole fifths of customers with a smaller value, so
    equal values score the same.
    """
    customers = staged(
        purchase_lines(clean).groupBy("CustomerID").agg(
            F.max("InvoiceDate").alias("last_time"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.coalesce(F.sum(F.col("Quantity").cast("long") * price_cents()), F.lit(0)).alias("amount_cents"),
        ),
        "customers",
    )
    scores = []
    for column, score in (("last_time", "recency"), ("invoices", "frequency"), ("amount_cents", "monetary")):
        above = (F.col(column) > F.lit(b).cast(customers.schema[column].dataType) for b in fifth_bounds(customers, column))
        scores.append(sum((x.cast("int") for x in above), F.lit(1)).alias(score))
    return customers.select("*", *scores)


#: Quantities are filed under ranges of 1, 4, 16, ... units; this many sizes cover every integer.
RANGE_SIZES = 16


def match_cancellations(clean: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's latest earlier purchase of the product that covers it.

    The purchase has at least as many units; ties go to the greatest invoice
    number, then the smallest quantity. Lines without one keep NULLs.

    Purchases and cancellations never meet in pairs. A purchase is filed under
    the range of each size that holds its quantity. A cancellation asks its own
    quantity and the ranges that together hold all greater ones. In each range a
    running maximum over time gives the latest purchase.
    """
    product = ["CustomerID", "StockCode"]
    cancelled = clean.where((F.col("Quantity") < 0) & starts_with_c("InvoiceNo")).select(*KEY)
    units = -F.col("Quantity").cast("long")
    sizes = F.sequence(F.lit(0), F.lit(RANGE_SIZES - 1))
    place = lambda size, number: F.struct(size.cast("int").alias("size"), number.cast("long").alias("number"))
    within = lambda quantity, size: F.floor(quantity / F.pow(F.lit(4.0), size)).cast("long")

    # the ranges beside the one that holds the quantity, up to the end of the next larger range
    beside = lambda size: F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(3)), lambda k: place(size, within(units, size) + k)),
        lambda p: within(p.number, F.lit(1)) == within(units, size + 1),
    )
    asked = F.concat(F.array(place(F.lit(0), units)), F.flatten(F.transform(sizes, beside)))
    asking = cancelled.select("*", F.explode(asked).alias("range"))

    bought = purchase_lines(clean).join(cancelled.select(*product).distinct(), product, "left_semi")
    # range 0 of each size is never asked
    filed = F.filter(F.transform(sizes, lambda size: place(size, within(F.col("Quantity"), size))), lambda p: p.number > 0)
    purchase = F.struct("InvoiceDate", "InvoiceNo", (-F.col("Quantity")).alias("less"))
    offered = bought.select(*product, "InvoiceDate", purchase.alias("purchase"), F.explode(filed).alias("range"))

    latest = F.max("purchase").over(Window.partitionBy(*product, "range").orderBy("InvoiceDate"))
    found = asking.unionByName(offered, allowMissingColumns=True).withColumn("latest", latest).where("purchase is null")
    return found.groupBy(*KEY).agg(F.max("latest").alias("latest")).select(
        *KEY,
        F.col("latest.InvoiceNo").alias("purchase_invoice"),
        F.col("latest.InvoiceDate").alias("purchase_time"),
        (-F.col("latest.less")).alias("purchase_quantity"),
    )


def products_bought_together(clean: DataFrame, min_percent: float = 1) -> DataFrame:
    """Pairs of product codes on at least ``min_percent`` percent of all invoices, with confidence and lift.

    A pair is never more frequent than either code, so rare codes are left out
    first; what remains of an invoice is at most the list of frequent codes.
    Its pairs are counted where it lies, and only counts are shuffled.
    """
    items = staged(purchase_lines(clean).select("InvoiceNo", "StockCode").distinct(), "basket-items")
    total = items.agg(F.count_distinct("InvoiceNo")).first()[0]
    enough = F.col("baskets") * 100 >= F.lit(min_percent * total)
    codes = staged(items.groupBy("StockCode").agg(F.count("*").alias("baskets")).where(enough), "frequent-codes")
    baskets = items.join(codes, "StockCode").groupBy("InvoiceNo").agg(F.array_sort(F.collect_list("StockCode")).alias("codes"))
    firsts = baskets.select("codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = firsts.select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    pairs = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("baskets")).where(enough)
    for code in ("a", "b"):
        pairs = pairs.join(codes.toDF(f"code_{code}", f"baskets_{code}"), f"code_{code}")
    confidence = F.col("baskets") / F.col("baskets_a")
    return pairs.select(
        "code_a",
        "code_b",
        "baskets",
        confidence.alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (confidence / (F.col("baskets_b") / F.lit(total))).alias("lift"),
    )
