"""Sales reports over clean invoice lines.

Every report is a grouped aggregate. Sums and counts combine map-side, and
distinct counts are planned by Spark as a two-level aggregate (first on the
group and the counted column, then on the group), so a hot group such as the
wholesale account or the home country never lands on one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import amount_sum, is_number, price_cents
from tillroll.functions.text import starts_with_c
from tillroll.schemas import TRANSACTION_COLUMNS


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per invoice day: invoices, lines, units, value, customers, cancelled lines."""
    return (
        clean.groupBy(F.to_date("InvoiceDate").alias("day"))
        .agg(
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count("*").alias("lines"),
            F.sum("Quantity").alias("units"),
            amount_sum().alias("amount"),
            F.count_distinct("CustomerID").alias("customers"),
            F.count_if(F.col("Quantity") < 0).alias("cancelled_lines"),
        )
    )


def country_sales(clean: DataFrame) -> DataFrame:
    """Per recorded country (exact text, NULL one group): lines, invoices, customers, value."""
    return clean.groupBy("Country").agg(
        F.count("*").alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("Quantity").alias("units"),
        amount_sum().alias("amount"),
    )


def product_sales(clean: DataFrame) -> DataFrame:
    """Per product code (exact text): lines, invoices, customers, units, value."""
    return clean.groupBy("StockCode").agg(
        F.count("*").alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("Quantity").alias("units"),
        amount_sum().alias("amount"),
    )


def sales_by_group(clean: DataFrame) -> DataFrame:
    """The daily, country and product totals as one table: report, group_value and the figures they share."""
    figures = ("lines", "invoices", "customers", "units", "amount")
    reports = [("daily_sales", "day", daily_sales), ("country_sales", "Country", country_sales), ("product_sales", "StockCode", product_sales)]
    tables = [f(clean).select(F.lit(n).alias("report"), F.col(g).cast("string").alias("group_value"), *figures) for n, g, f in reports]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, invoices, cancellations, lines, units, value."""
    cancel = starts_with_c("InvoiceNo")
    return clean.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("first_time"),
        F.max("InvoiceDate").alias("last_time"),
        F.count_distinct(F.when(~cancel, F.col("InvoiceNo"))).alias("invoices"),
        F.count_distinct(F.when(cancel, F.col("InvoiceNo"))).alias("cancellations"),
        F.count("*").alias("lines"),
        F.sum("Quantity").alias("units"),
        amount_sum().alias("amount"),
    )


def invoice_summary(clean: DataFrame) -> DataFrame:
    """One row per invoice: size, value, customers, time and cancellation flag."""
    return clean.groupBy("InvoiceNo").agg(
        F.count("*").alias("lines"),
        F.count_distinct("StockCode").alias("products"),
        F.sum("Quantity").alias("units"),
        amount_sum().alias("amount"),
        F.count_distinct("CustomerID").alias("customers"),
        F.min("InvoiceDate").alias("invoice_time"),
    ).withColumn("is_cancellation", starts_with_c("InvoiceNo"))


def cancelled_invoices(clean: DataFrame) -> DataFrame:
    """One row per cancellation invoice (number starting with C)."""
    return (
        clean.filter(starts_with_c("InvoiceNo"))
        .groupBy("InvoiceNo")
        .agg(
            F.count("*").alias("lines"),
            F.sum("Quantity").alias("units"),
            amount_sum().alias("amount"),
            F.count_distinct("CustomerID").alias("customers"),
            F.min("InvoiceDate").alias("first_time"),
        )
    )


def top_products_by_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling codes by value in each country.

    Value is quantity times the price in whole cents. Lines are first summed
    per (country, code), so the ranking window sees one row per pair; the
    rank filter lets Spark keep only the top ``k`` per country in each task
    before the window's shuffle.
    """
    cents = price_cents()
    per_code = (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("Country", "StockCode")
        .agg(F.coalesce(F.sum(F.col("Quantity").cast("long") * cents), F.lit(0)).alias("amount_cents"))
    )
    w = Window.partitionBy("Country").orderBy(F.desc("amount_cents"), F.asc("StockCode"))
    return (
        per_code.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(k))
        .select("Country", "rank", "StockCode", "amount_cents")
    )


def monthly_customer_activity(clean: DataFrame) -> DataFrame:
    """Per month: active and first-time customers, invoices and lines.

    First months come from one aggregate per customer; both sides are then
    small (one row per month) and join on the month.
    """
    dated = clean.select(F.trunc("InvoiceDate", "month").cast("date").alias("month"), "CustomerID", "InvoiceNo")
    activity = dated.groupBy("month").agg(
        F.count_distinct("CustomerID").alias("active_customers"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count("*").alias("lines"),
    )
    first_month = dated.groupBy("CustomerID").agg(F.min("month").alias("month"))
    new = first_month.groupBy("month").agg(F.count("*").alias("new_customers"))
    return activity.join(new, "month", "left").select(
        "month",
        "active_customers",
        F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"),
        "invoices",
        "lines",
    )


def price_history(clean: DataFrame) -> DataFrame:
    """Every (code, price) sold, with first and last time seen and its lines."""
    return (
        clean.filter(is_number("UnitPrice"))
        .groupBy("StockCode", "UnitPrice")
        .agg(
            F.min("InvoiceDate").alias("first_time"),
            F.max("InvoiceDate").alias("last_time"),
            F.count("*").alias("lines"),
        )
    )


def nonpositive_price_lines(clean: DataFrame) -> DataFrame:
    """Clean lines whose price is NULL, NaN, zero or negative, with the issue."""
    p = F.col("UnitPrice")
    issue = (
        F.when(p.isNull(), F.lit("null"))
        .when(F.isnan(p), F.lit("nan"))
        .when(p == 0, F.lit("zero"))
        .when(p < 0, F.lit("negative"))
    )
    return clean.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def customer_lines(clean: DataFrame, customer: int = 14000) -> DataFrame:
    """Every clean line of one customer."""
    return clean.filter(F.col("CustomerID") == F.lit(customer)).select(*TRANSACTION_COLUMNS)


def invoice_lookup(clean: DataFrame, invoice: str = "500001") -> DataFrame:
    """Every clean line of one invoice number, compared exactly."""
    return clean.filter(F.col("InvoiceNo") == F.lit(invoice)).select(*TRANSACTION_COLUMNS)


def stock_code_case_variants(clean: DataFrame) -> DataFrame:
    """Product codes spelt in several letter cases, with their spellings and lines."""
    per_code = clean.groupBy("StockCode").agg(F.count("*").alias("lines"))
    return (
        per_code.groupBy(F.upper("StockCode").alias("code_upper"))
        .agg(F.array_sort(F.collect_list("StockCode")).alias("spellings"), F.sum("lines").alias("lines"))
        .filter(F.size("spellings") >= 2)
    )


def invoice_consistency(clean: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time.

    A NULL country counts as a value of its own.
    """
    country_value = F.struct(F.col("Country"))
    return (
        clean.groupBy("InvoiceNo")
        .agg(
            F.count_distinct("CustomerID").alias("customers"),
            F.count_distinct(country_value).alias("countries"),
            F.count_distinct("InvoiceDate").alias("times"),
            F.count("*").alias("lines"),
        )
        .filter((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("times") > 1))
    )


def stock_price_variants(stock: DataFrame) -> DataFrame:
    """Product codes with several stock rows, with distinct descriptions and prices."""
    priced = F.when(is_number("UnitPrice"), F.col("UnitPrice"))
    return (
        stock.groupBy("StockCode")
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct("Description").alias("descriptions"),
            F.count_distinct(priced).alias("prices"),
            F.min(priced).alias("min_price"),
            F.max(priced).alias("max_price"),
        )
        .filter(F.col("variants") > 1)
    )


def customer_country_conflicts(customers: DataFrame) -> DataFrame:
    """Customers recorded with two or more countries, with the sorted countries.

    The customer table holds one row per (customer, country), so each group
    is as small as the number of countries a customer used.
    """
    grouped = customers.groupBy("CustomerID").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_list("Country")).alias("named"),
        F.count_if(F.col("Country").isNull()).alias("nulls"),
    )
    # collect_list skips NULLs; a NULL country is put back at the end.
    with_null = F.concat(F.col("named"), F.array(F.lit(None).cast("string")))
    countries = F.when(F.col("nulls") > 0, with_null).otherwise(F.col("named"))
    return grouped.filter(F.col("rows") >= 2).select("CustomerID", countries.alias("countries"))
