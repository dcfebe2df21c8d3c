"""Reports over a data folder, one function per report.

Each function takes a ``SparkSession`` and the folder holding the input
tables and returns a lazy DataFrame; nothing runs until the caller acts on
it. Reports on clean lines clean the raw lines on the way, exactly as the
cleaning job does, so they always agree with the staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, checks, clean, drift, forecast, history, profile, purchases, sales, similar, star, stock_items
from tillroll.sources import tables
from tillroll.workspace import reuse


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, tables_dir)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_lines(raw_lines(spark, tables_dir))


def reused_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines written once to the shared checkpoint folder, for reports that use them often."""
    return reuse(clean_lines(spark, tables_dir))


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.kept_lines(raw_lines(spark, tables_dir))


# Profiles of the raw delivery.


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per raw column before and after dropping NULL-key rows."""
    return profile.null_profile(raw_lines(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a NULL key column, one row per line and NULL column."""
    return profile.null_key_rows(raw_lines(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys kept on more than one row before dedup, with their counts."""
    return profile.duplicate_groups(kept_lines(spark, tables_dir))


def raw_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of missing keys, bad dates, repeats and clean rows."""
    return profile.raw_violation_counts(raw_lines(spark, tables_dir))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected raw line with its failing key columns and date text."""
    return profile.reject_reasons(raw_lines(spark, tables_dir))


def invoice_date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text under the strict and the lenient rule."""
    return profile.date_parse_audit(raw_lines(spark, tables_dir))


def invoice_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in invoice-number order."""
    return profile.preview(raw_lines(spark, tables_dir), n)


def clean_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: raw rows, rejects and the line keys it brought first."""
    return profile.clean_accounting(raw_lines(spark, tables_dir))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys delivered in two or more files."""
    return profile.cross_file_duplicates(raw_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str, min_days: int = 1) -> DataFrame:
    """Lines delivered at least ``min_days`` after their invoice day."""
    return profile.late_lines(raw_lines(spark, tables_dir), min_days)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and combination of failing key columns."""
    return profile.quarantine_summary(raw_lines(spark, tables_dir))


# The star tables and lookups on them.


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table: five key columns per clean line."""
    return star.fact_orders(clean_lines(spark, tables_dir))


def dim_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock table: distinct code, description and price."""
    return star.dim_stock(clean_lines(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table: distinct customer and country."""
    return star.dim_customers(clean_lines(spark, tables_dir))


def stock_lookup(spark: SparkSession, tables_dir: str, code: str = "SHIP") -> DataFrame:
    """The stock rows of one product code."""
    raw = tables.invoice_lines(spark, tables_dir).where(F.col("StockCode").contains(code))
    return star.stock_lookup(star.dim_stock(clean.clean_lines(raw)), code)


def orders_with_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with one description and price per product."""
    lines = reused_clean_lines(spark, tables_dir)
    return star.orders_with_stock(star.fact_orders(lines), star.dim_stock(lines))


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with one country per customer."""
    lines = reused_clean_lines(spark, tables_dir)
    return star.orders_with_customer(star.fact_orders(lines), star.dim_customers(lines))


def orders_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code, its fact lines as one sorted list."""
    lines = reused_clean_lines(spark, tables_dir)
    return star.orders_by_product(star.fact_orders(lines), star.dim_stock(lines))


def orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, their fact lines as one sorted list."""
    lines = reused_clean_lines(spark, tables_dir)
    return star.orders_by_customer(star.fact_orders(lines), star.dim_customers(lines))


def stock_price_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes whose stock rows disagree on description or price."""
    return sales.stock_price_variants(dim_stock(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers recorded with more than one country."""
    return sales.customer_country_conflicts(dim_customers(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared primary keys of the star tables: NULL keys, repeats, surplus rows."""
    return checks.check_primary_keys(star.star_tables(reused_clean_lines(spark, tables_dir)))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-table text values longer than the declared 255 characters."""
    return checks.check_lengths(star.star_tables(reused_clean_lines(spark, tables_dir)))


# Sales reports on clean lines.


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of invoices, lines, units, value and customers."""
    return sales.daily_sales(clean_lines(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per recorded country."""
    return sales.country_sales(clean_lines(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per product code."""
    return sales.product_sales(clean_lines(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer purchase history."""
    return sales.customer_summary(clean_lines(spark, tables_dir))


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice with its size and value."""
    return sales.invoice_summary(clean_lines(spark, tables_dir))


def cancelled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation invoices with their lines, units and value."""
    return sales.cancelled_invoices(clean_lines(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling codes by value in each country."""
    return sales.top_products_by_country(clean_lines(spark, tables_dir), k)


def monthly_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and first-time customers per month."""
    return sales.monthly_customer_activity(clean_lines(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price a code sold at, with first and last time seen."""
    return sales.price_history(clean_lines(spark, tables_dir))


def nonpositive_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines with a missing, NaN, zero or negative price."""
    return sales.nonpositive_price_lines(clean_lines(spark, tables_dir))


def customer_lines(spark: SparkSession, tables_dir: str, customer: int = 14000) -> DataFrame:
    """Every clean line of one customer."""
    # customer and trimmed codes belong to the line key, so filtering first keeps the same rows
    raw = tables.invoice_lines(spark, tables_dir).where(F.col("CustomerID") == customer)
    return sales.customer_lines(clean.clean_lines(raw), customer)


def invoice_lookup(spark: SparkSession, tables_dir: str, invoice: str = "500001") -> DataFrame:
    """Every clean line of one invoice."""
    raw = tables.invoice_lines(spark, tables_dir).where(F.col("InvoiceNo").contains(invoice))
    return sales.invoice_lookup(clean.clean_lines(raw), invoice)


def stock_code_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes spelt in several letter cases."""
    return sales.stock_code_case_variants(clean_lines(spark, tables_dir))


def invoice_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time."""
    return sales.invoice_consistency(clean_lines(spark, tables_dir))


# Approximate summaries.


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return approx.approx_distinct_customers_by_day(clean_lines(spark, tables_dir))


def approx_price_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile price per product code."""
    return approx.approx_price_quantiles_by_product(clean_lines(spark, tables_dir))


def approx_frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes carrying at least 1% of clean lines."""
    return approx.approx_frequent_products(clean_lines(spark, tables_dir))


def approx_distinct_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows and the estimated number of distinct line keys among them."""
    return approx.approx_distinct_line_keys(kept_lines(spark, tables_dir))


# Stock API submissions.


def accepted_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_items.accepted_items(tables.stock_submissions(spark, tables_dir))


def stock_submission_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock API requests that fail validation, with the first reason and field."""
    return stock_items.rejected_requests(tables.stock_submissions(spark, tables_dir))


def stock_submission_existing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted items whose code already has stock rows."""
    return stock_items.existing_code_submissions(
        accepted_submissions(spark, tables_dir), dim_stock(spark, tables_dir)
    )


def stock_table_after_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock table plus every accepted submitted item."""
    return stock_items.stock_after_appends(dim_stock(spark, tables_dir), accepted_submissions(spark, tables_dir))


def stock_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows of every code sent in an accepted request."""
    return star.lookup_batch(dim_stock(spark, tables_dir), accepted_submissions(spark, tables_dir), "StockCode")


# What customers buy and give back.


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, scores from 1 to 5 for how recently, how often and for how much they bought."""
    return purchases.customer_segments(clean_lines(spark, tables_dir))


def match_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancelled line with the latest earlier purchase that covers it."""
    return purchases.match_cancellations(reused_clean_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, min_percent: float = 1) -> DataFrame:
    """Product codes often on one invoice, with confidence and lift."""
    return purchases.products_bought_together(clean_lines(spark, tables_dir), min_percent)


def invoice_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers missing from the orders, and how many of them were delivered but rejected."""
    return history.invoice_number_gaps(fact_orders(spark, tables_dir), raw_lines(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far quantities and prices of each delivered file lie from the store's previous file."""
    return drift.delivery_drift(raw_lines(spark, tables_dir))


def similar_products(spark: SparkSession, tables_dir: str, min_percent: int = 80) -> DataFrame:
    """Pairs of product codes whose descriptions share at least ``min_percent`` percent of their words."""
    return similar.similar_products(dim_stock(spark, tables_dir), min_percent)


def order_history_pages(spark: SparkSession, tables_dir: str, page_lines: int = 1000) -> DataFrame:
    """Each customer's fact lines in order, in pages of ``page_lines``."""
    return star.order_history_pages(fact_orders(spark, tables_dir), page_lines)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product in the last 28 days of 2026, as forecast before them, and forecast for the next 28 days."""
    return forecast.demand_forecast(clean_lines(spark, tables_dir))
