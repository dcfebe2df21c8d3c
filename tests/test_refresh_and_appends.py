"""Refreshing from archives, appending to the served stock table, and reading it from a database."""

import compare
import pytest
from pyspark.sql import functions as F

from tillroll.operators import clean
from tillroll.plans import jobs, landing, reports
from tillroll.schemas import KEY
from tillroll.sources import tables


def test_database_gives_every_row_back_in_any_number_of_parts(spark):
    folder = compare.tables_dir("odd")
    want = reports.stock_table_after_appends(spark, folder).collect()
    for parts in (1, 8):
        got = jobs.database_stock_table(spark, folder, parts)
        assert got.rdd.getNumPartitions() == parts
        assert compare.diff(got.collect(), want) == ""


def test_staged_reports_agree_with_the_single_ones(spark):
    folder = compare.tables_dir("sf0.001")
    got = jobs.staged_clean_lines_reports(spark, folder)
    totals = got.groupBy("report").agg(F.sum("lines"), F.sum("units"), F.round(F.sum("amount"), 2)).collect()
    assert len(totals) == 3 and len({tuple(r)[1:] for r in totals}) == 1
    figures = ["invoices", "customers", "units"]
    single = reports.product_sales(spark, folder).select("StockCode", *figures).collect()
    assert compare.diff(got.where("report = 'product_sales'").select("group_value", *figures).collect(), single) == ""


def test_merging_shuffles_only_published_lines_that_the_archives_may_hold(spark, scratch_dir, monkeypatch):
    folder = compare.tables_dir("odd")
    jobs.star_load(spark, folder)
    compared = []
    missing = landing.missing_rows
    monkeypatch.setattr(landing, "missing_rows", lambda rows, table: compared.append((rows, table)) or missing(rows, table))
    landing.merge_archives(spark, tables.landing_archives(spark, folder).limit(1), scratch_dir)
    keys = [(rows.count(), table.count()) for rows, table in compared if rows.columns == list(KEY)]
    assert len(keys) == 1 and keys[0][1] <= keys[0][0]
