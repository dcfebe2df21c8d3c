"""The star split of clean lines: one fact table and two dimensions.

The fact keeps one row per clean line. The dimensions are distinct rows over
their columns, as published, so a product sold at two prices has two stock
rows. Joins that need one dimension row per key first reduce the dimension
with :func:`one_row_per_key`.

Joins are plain equi-joins. Catalyst and adaptive execution choose the
strategy from runtime sizes: a dimension under the broadcast threshold is
broadcast, a larger one is sort-merge joined, and skewed fact keys (popular
products, the wholesale account) are split by the skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.clean import dedup_first
from tillroll.operators.running import running_totals
from tillroll.schemas import CUSTOMERS_TABLE, FACT_TABLE, KEY, STAR_COLUMNS, STOCK_TABLE
from tillroll.workspace import staged


def fact_orders(clean: DataFrame) -> DataFrame:
    """The fact table: the five key columns of every clean line, no distinct."""
    return clean.select(*STAR_COLUMNS[FACT_TABLE])


def dim_stock(clean: DataFrame) -> DataFrame:
    """The stock table: distinct (StockCode, Description, UnitPrice).

    ``distinct`` is a hash aggregate on all three columns with a map-side
    partial step, so repeats collapse before the shuffle.
    """
    return clean.select(*STAR_COLUMNS[STOCK_TABLE]).distinct()


def dim_customers(clean: DataFrame) -> DataFrame:
    """The customer table: distinct (CustomerID, Country)."""
    return clean.select(*STAR_COLUMNS[CUSTOMERS_TABLE]).distinct()


def star_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The three published tables built from clean lines, by table name."""
    return {
        FACT_TABLE: fact_orders(clean),
        STOCK_TABLE: dim_stock(clean),
        CUSTOMERS_TABLE: dim_customers(clean),
    }


def one_row_per_key(dim: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Reduce a dimension to its first row per key by ``order``, NULLs last."""
    return dedup_first(dim, (key,), order)


def orders_with_stock(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Every fact line with the description and price of its product.

    The stock rows are first reduced to one per code, so the join is
    many-to-one and keeps the fact's row count. They are written first, as in
    :func:`orders_with_customer`.
    """
    one = staged(one_row_per_key(stock, "StockCode", ("Description", "UnitPrice")), "stock")
    return fact.join(one, "StockCode", "left").select(*KEY, "Description", "UnitPrice")


def orders_with_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every fact line with its customer's country, one customer row per ID.

    The customers are written first. Their size is then known, and the join has
    nothing but shuffles below it, which lets Spark split the lines of a large account.
    """
    one = staged(one_row_per_key(customers, "CustomerID", ("Country",)), "customers")
    return fact.join(one, "CustomerID", "left").select(*KEY, "Country")


def _lines_by(fact: DataFrame, key: str, sort_fields: Sequence[str], out_fields: Sequence[str]) -> DataFrame:
    # collect_list is a partial aggregate: each task builds its sublists
    # before the shuffle on the key. The lists are sorted once per key with
    # the sort fields leading the struct, then reshaped to the output order.
    gathered = fact.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("sorted"))
    reshaped = F.transform("sorted", lambda x: F.struct(*[x[f].alias(f) for f in out_fields]))
    return gathered.select(key, reshaped.alias("lines"))


def orders_by_product(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Per stock code, its fact lines as one sorted list; empty for none.

    Sorted by InvoiceNo, then InvoiceDate, Quantity and CustomerID.
    """
    fields = ("InvoiceNo", "Quantity", "InvoiceDate", "CustomerID")
    lists = _lines_by(fact, "StockCode", ("InvoiceNo", "InvoiceDate", "Quantity", "CustomerID"), fields)
    codes = stock.select("StockCode").distinct()
    empty = F.array().cast(lists.schema["lines"].dataType)
    return codes.join(lists, "StockCode", "left").select(
        "StockCode", F.coalesce(F.col("lines"), empty).alias("lines")
    )


def orders_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer, their fact lines as one sorted list; empty for none.

    Sorted by InvoiceDate, then InvoiceNo, StockCode and Quantity.
    """
    fields = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate")
    lists = _lines_by(fact, "CustomerID", ("InvoiceDate", "InvoiceNo", "StockCode", "Quantity"), fields)
    ids = customers.select("CustomerID").distinct()
    empty = F.array().cast(lists.schema["lines"].dataType)
    return ids.join(lists, "CustomerID", "left").select(
        "CustomerID", F.coalesce(F.col("lines"), empty).alias("lines")
    )


def order_history_pages(fact: DataFrame, page_lines: int = 1000) -> DataFrame:
    """Per customer, their fact lines in pages: CustomerID, page (from 0), lines.

    The pages of a customer, read in turn, give the list of :func:`orders_by_customer`.
    All but the last hold ``page_lines`` lines. Positions come from running totals over
    the sorted lines, so the largest account is never one row or one task.
    """
    order = ("InvoiceDate", "InvoiceNo", "StockCode", "Quantity")
    placed = running_totals(fact.select("CustomerID", *order, F.lit(1).alias("place")), ("CustomerID",), order, ("place",))
    page = F.floor((F.col("running_place") - 1) / page_lines).alias("page")
    pages = placed.groupBy("CustomerID", page).agg(F.array_sort(F.collect_list(F.struct(*order))).alias("sorted"))
    fields = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate")
    return pages.select("CustomerID", "page", F.transform("sorted", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("lines"))


def stock_lookup(stock: DataFrame, code: str = "SHIP") -> DataFrame:
    """The stock rows of one product code, compared exactly."""
    return stock.filter(F.col("StockCode") == F.lit(code))


def lookup_batch(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals some value of ``keys[column]``.

    A left semi join returns each table row once however often its key is
    asked for.
    """
    return table.join(keys.select(column), column, "left_semi")
