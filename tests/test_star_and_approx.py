"""Grouped lists against a plain-Python grouping; estimates within their bounds."""

import math
from collections import defaultdict

import compare
from tillroll.operators import star
from tillroll.plans import reports


def test_orders_by_customer_lists_are_complete_and_sorted(spark):
    folder = compare.tables_dir("odd")
    fact = reports.fact_orders(spark, folder).collect()
    want = defaultdict(list)
    for r in fact:
        want[r["CustomerID"]].append((r["InvoiceDate"], r["InvoiceNo"], r["StockCode"], r["Quantity"]))
    got = reports.orders_by_customer(spark, folder).collect()
    assert {r["CustomerID"] for r in got} == {r["CustomerID"] for r in reports.dim_customers(spark, folder).collect()}
    for r in got:
        lines = [(x["InvoiceDate"], x["InvoiceNo"], x["StockCode"], x["Quantity"]) for x in r["lines"]]
        assert lines == sorted(want.get(r["CustomerID"], []))


def test_orders_by_product_lists_are_complete_and_sorted(spark):
    folder = compare.tables_dir("sf0.001")
    want = defaultdict(list)
    for r in reports.fact_orders(spark, folder).collect():
        want[r["StockCode"]].append((r["InvoiceNo"], r["InvoiceDate"], r["Quantity"], r["CustomerID"]))
    for r in reports.orders_by_product(spark, folder).collect():
        lines = [(x["InvoiceNo"], x["InvoiceDate"], x["Quantity"], x["CustomerID"]) for x in r["lines"]]
        assert lines == sorted(want.get(r["StockCode"], []))


def test_distinct_customer_estimates_within_five_percent(spark):
    folder = compare.tables_dir("odd")
    exact = {r["day"]: r["customers"] for r in reports.daily_sales(spark, folder).collect()}
    est = {r["day"]: r["customers_est"] for r in reports.approx_distinct_customers_by_day(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_line_key_estimate_within_two_percent(spark):
    folder = compare.tables_dir("odd")
    row = reports.approx_distinct_line_keys(spark, folder).first()
    exact = reports.clean_lines(spark, folder).count()
    assert row["kept_rows"] == reports.kept_lines(spark, folder).count()
    assert abs(row["distinct_keys_est"] - exact) <= 0.02 * exact


def test_price_quantiles_within_rank_bound(spark):
    folder = compare.tables_dir("odd")
    prices = defaultdict(list)
    for r in reports.clean_lines(spark, folder).select("StockCode", "UnitPrice").collect():
        if r["UnitPrice"] is not None and not math.isnan(r["UnitPrice"]):
            prices[r["StockCode"]].append(r["UnitPrice"])
    for r in reports.approx_price_quantiles_by_product(spark, folder).collect():
        values = sorted(prices[r["StockCode"]])
        n = len(values)
        assert r["lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_the_customers_of_a_large_account_are_joined_without_an_aggregate_below(spark):
    fact = spark.range(50).selectExpr(
        "cast(id as string) as InvoiceNo", "'10001' as StockCode", "1 as Quantity",
        "timestamp_ntz'2026-01-02 10:00' as InvoiceDate", "if(id < 40, 1, cast(id as int)) as CustomerID",
    )
    customers = spark.createDataFrame([(1, "France"), (1, "Belgium"), (41, None)], "CustomerID int, Country string")
    out = star.orders_with_customer(fact, customers)
    assert "Aggregate" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["CustomerID"], r["Country"]) for r in out.collect() if r["Country"]) == [(1, "Belgium")] * 40
    assert out.count() == 50
