"""Checks fail where they should, and publishing is all-or-nothing."""

import datetime as dt
import os

import pytest

import compare
from tillroll.operators import star
from tillroll.plans import jobs
from tillroll.schemas import RAW_SCHEMA

T = dt.datetime(2026, 1, 2, 10, 0)


def test_delivery_without_a_usable_row(spark, scratch_dir):
    rows = [("1", None, "x", 1, "1/2/2026 3:04", 1.0, 1, "UK", "f", i) for i in range(3)]
    run = jobs.run_cleaning(spark.createDataFrame(rows, RAW_SCHEMA), f"{scratch_dir}/clean", f"{scratch_dir}/rejected")
    assert (run.input_rows, run.clean.count(), run.quarantine.count(), run.removed_duplicates) == (3, 0, 3, 0)


def test_star_load_repeatable_and_jdbc_not_doubled(spark, scratch_dir):
    folder = compare.tables_dir("sf0.001")
    first = sorted(jobs.star_load(spark, folder).collect())
    assert sorted(jobs.star_load(spark, folder).collect()) == first
    once = sorted(jobs.publish_jdbc_overwrite(spark, folder).collect())
    assert sorted(jobs.publish_jdbc_overwrite(spark, folder).collect()) == once == first


def test_stock_append_adds_exactly_its_batch(spark):
    folder = compare.tables_dir("sf0.001")
    first = jobs.stock_item_append(spark, folder).count()
    before = spark.table("stock_table").count()
    assert first > 0 and jobs.stock_item_append(spark, folder).count() == first
    assert spark.table("stock_table").count() == before + first
