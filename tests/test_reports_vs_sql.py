"""Each report equals its reference SQL run in DuckDB over the same tables."""

import pytest

import compare
from tillroll.plans import jobs, reports, reports_sql

# (report, reference SQL) pairs; jobs that write are checked in test_jobs.
CASES = {
    "null_profile": (reports.null_profile, reports_sql.NULL_PROFILE),
    "null_key_rows": (reports.null_key_rows, reports_sql.NULL_KEY_ROWS),
    "duplicate_groups": (reports.duplicate_groups, reports_sql.DUPLICATE_GROUPS),
    "raw_violation_counts": (reports.raw_violation_counts, reports_sql.RAW_VIOLATION_COUNTS),
    "reject_reasons": (reports.reject_reasons, reports_sql.REJECT_REASONS),
    "invoice_date_parse_audit": (reports.invoice_date_parse_audit, reports_sql.INVOICE_DATE_PARSE_AUDIT),
    "invoice_preview": (reports.invoice_preview, reports_sql.INVOICE_PREVIEW),
    "clean_accounting": (reports.clean_accounting, reports_sql.CLEAN_ACCOUNTING),
    "cross_file_duplicates": (reports.cross_file_duplicates, reports_sql.CROSS_FILE_DUPLICATES),
    "late_lines": (reports.late_lines, reports_sql.LATE_LINES),
    "quarantine_summary": (reports.quarantine_summary, reports_sql.QUARANTINE_SUMMARY),
    "clean_lines": (reports.clean_lines, reports_sql.CLEAN_AND_QUARANTINE),
    "fact_orders": (reports.fact_orders, reports_sql.FACT_ORDERS),
    "dim_stock": (reports.dim_stock, reports_sql.DIM_STOCK),
    "dim_customers": (reports.dim_customers, reports_sql.DIM_CUSTOMERS),
    "stock_lookup": (reports.stock_lookup, reports_sql.STOCK_LOOKUP),
    "orders_with_stock": (reports.orders_with_stock, reports_sql.ORDERS_WITH_STOCK),
    "orders_with_customer": (reports.orders_with_customer, reports_sql.ORDERS_WITH_CUSTOMER),
    "stock_price_variants": (reports.stock_price_variants, reports_sql.STOCK_PRICE_VARIANTS),
    "customer_country_conflicts": (reports.customer_country_conflicts, reports_sql.CUSTOMER_COUNTRY_CONFLICTS),
    "check_primary_keys": (reports.check_primary_keys, reports_sql.CHECK_PRIMARY_KEYS),
    "check_lengths": (reports.check_lengths, reports_sql.CHECK_LENGTHS),
    "daily_sales": (reports.daily_sales, reports_sql.DAILY_SALES),
    "country_sales": (reports.country_sales, reports_sql.COUNTRY_SALES),
    "product_sales": (reports.product_sales, reports_sql.PRODUCT_SALES),
    "customer_summary": (reports.customer_summary, reports_sql.CUSTOMER_SUMMARY),
    "invoice_summary": (reports.invoice_summary, reports_sql.INVOICE_SUMMARY),
    "cancelled_invoices": (reports.cancelled_invoices, reports_sql.CANCELLED_INVOICES),
    "top_products_by_country": (reports.top_products_by_country, reports_sql.TOP_PRODUCTS_BY_COUNTRY),
    "monthly_customer_activity": (reports.monthly_customer_activity, reports_sql.MONTHLY_CUSTOMER_ACTIVITY),
    "price_history": (reports.price_history, reports_sql.PRICE_HISTORY),
    "nonpositive_price_lines": (reports.nonpositive_price_lines, reports_sql.NONPOSITIVE_PRICE_LINES),
    "customer_lines": (reports.customer_lines, reports_sql.CUSTOMER_LINES),
    "invoice_lookup": (reports.invoice_lookup, reports_sql.INVOICE_LOOKUP),
    "stock_code_case_variants": (reports.stock_code_case_variants, reports_sql.STOCK_CODE_CASE_VARIANTS),
    "invoice_consistency": (reports.invoice_consistency, reports_sql.INVOICE_CONSISTENCY),
    "approx_frequent_products": (reports.approx_frequent_products, reports_sql.APPROX_FREQUENT_PRODUCTS),
    "stock_submission_rejects": (reports.stock_submission_rejects, reports_sql.STOCK_SUBMISSION_REJECTS),
    "accepted_submissions": (reports.accepted_submissions, reports_sql.STOCK_ITEM_APPEND),
    "stock_submission_existing_codes": (
        reports.stock_submission_existing_codes,
        reports_sql.STOCK_SUBMISSION_EXISTING_CODES,
    ),
    "stock_table_after_appends": (reports.stock_table_after_appends, reports_sql.STOCK_TABLE_AFTER_APPENDS),
    "stock_lookup_batch": (reports.stock_lookup_batch, reports_sql.STOCK_LOOKUP_BATCH),
    "customer_segments": (reports.customer_segments, reports_sql.CUSTOMER_SEGMENTS),
    "match_cancellations": (reports.match_cancellations, reports_sql.MATCH_CANCELLATIONS),
    "product_versions": (jobs.product_versions, reports_sql.PRODUCT_VERSIONS),
    "invoice_number_gaps": (reports.invoice_number_gaps, reports_sql.INVOICE_NUMBER_GAPS),
    "delivery_drift": (reports.delivery_drift, reports_sql.DELIVERY_DRIFT),
    "similar_products": (reports.similar_products, reports_sql.SIMILAR_PRODUCTS),
    "demand_forecast": (reports.demand_forecast, reports_sql.DEMAND_FORECAST),
    "erase_customers": (jobs.erase_customers, reports_sql.ERASE_CUSTOMERS),
    "products_bought_together": (reports.products_bought_together, reports_sql.PRODUCTS_BOUGHT_TOGETHER),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    report, sql = CASES[name]
    folder = compare.tables_dir(scale)
    got = report(spark, folder).collect()
    want = compare.duckdb_rows(sql, folder)
    assert compare.diff(got, want) == ""


def test_full_refresh_report_matches_reference_sql(spark):
    folder = compare.tables_dir("odd")
    got = jobs.full_refresh(spark, folder).collect()
    assert compare.diff(got, compare.duckdb_rows(reports_sql.FULL_REFRESH, folder)) == ""


def test_validate_transactions_matches_reference_sql(spark):
    folder = compare.tables_dir("odd")
    got = jobs.validate_transactions(spark, folder).collect()
    assert compare.diff(got, compare.duckdb_rows(reports_sql.VALIDATE_TRANSACTIONS, folder)) == ""
