"""Cleaning rules on small hand-built lines, including odd ones."""

import datetime as dt
import math

import compare
from pyspark.sql import functions as F

from tillroll.operators import clean, profile
from tillroll.plans import jobs
from tillroll.schemas import RAW_SCHEMA, TRANSACTION_COLUMNS

NOW = "1/2/2026 10:00"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def line(inv="500001", code="10001", desc="MUG", qty=1, date=NOW, price=1.5, cust=12345, country="France",
         src="store-000/2026-01-02.csv", n=2):
    return (inv, code, desc, qty, date, price, cust, country, src, n)


def test_blank_key_text_is_null_and_rejected(spark):
    df = raw(spark, [line(code=" \t"), line(inv="\r\n"), line(n=3)])
    out = clean.clean_lines(df).collect()
    assert len(out) == 1
    rejected = clean.rejected_lines(df).collect()
    assert sorted(r["reasons"][0] for r in rejected) == ["InvoiceNo", "StockCode"]


def test_trim_keeps_no_break_space_and_case(spark):
    df = raw(spark, [line(desc=" Mug \t", country=" france\n")])
    row = clean.clean_lines(df).first()
    assert row["Description"] == " Mug"
    assert row["Country"] == "france"


def test_three_rows_one_key_is_one_group_two_surplus(spark):
    df = raw(spark, [line(n=2), line(n=3, price=2.0), line(n=4, desc=None)])
    stats = profile.key_group_stats(clean.kept_lines(df)).first()
    assert (stats["duplicate_groups"], stats["surplus_rows"], stats["groups"]) == (1, 2, 1)


def test_first_row_wins_by_description_price_country_nulls_last(spark):
    df = raw(spark, [
        line(desc=None, price=0.5, n=2),
        line(desc="B", price=0.1, n=3),
        line(desc="A", price=float("nan"), n=4),
        line(desc="A", price=9.0, n=5),
    ])
    row = clean.clean_lines(df).first()
    assert (row["Description"], row["UnitPrice"]) == ("A", 9.0)


def test_nan_is_above_every_price(spark):
    df = raw(spark, [line(desc="A", price=float("nan"), n=2), line(desc="A", price=None, n=3)])
    row = clean.clean_lines(df).first()
    assert math.isnan(row["UnitPrice"])


def test_rows_differing_only_in_quantity_both_stay(spark):
    df = raw(spark, [line(qty=1), line(qty=2, n=3)])
    assert clean.clean_lines(df).count() == 2


def test_two_spellings_of_one_time_collapse(spark):
    df = raw(spark, [line(date="1/2/2026 9:05"), line(date="01/02/2026 09:05", n=3)])
    out = clean.clean_lines(df).collect()
    assert len(out) == 1 and out[0]["InvoiceDate"] == dt.datetime(2026, 1, 2, 9, 5)


def test_raw_key_first_keeps_both_spellings_and_bad_dates(spark):
    df = raw(spark, [line(date="1/2/2026 9:05"), line(date="01/02/2026 09:05", n=3), line(date="junk", n=4),
                     line(inv="", n=5)])
    out = clean.raw_key_first_clean(df).collect()
    assert len(out) == 3
    assert sum(r["InvoiceDate"] is None for r in out) == 1


def test_cancellations_and_zero_prices_stay(spark):
    df = raw(spark, [line(inv="C500002", qty=-3, price=0.0)])
    assert clean.clean_lines(df).count() == 1


def test_input_equals_clean_plus_rejected_plus_removed(spark):
    rows = [line(n=i, qty=i % 3, cust=None if i % 5 == 0 else 1, date="bad" if i % 7 == 0 else NOW)
            for i in range(2, 60)]
    df = raw(spark, rows + rows[:10])
    kept = clean.kept_lines(df).count()
    cleaned = clean.clean_lines(df).count()
    rejected = clean.rejected_lines(df).count()
    assert df.count() == cleaned + rejected + (kept - cleaned)


def test_cleaning_is_idempotent_and_partition_independent(spark):
    rows = [line(n=i, qty=i % 4, desc=f" item {i % 3} ") for i in range(2, 40)]
    df = raw(spark, rows)
    once = clean.clean_lines(df)
    again = clean.clean_lines(once.withColumn("InvoiceDate", F.date_format("InvoiceDate", "M/d/yyyy H:mm"))
                              .withColumn("src_file", F.lit("x")).withColumn("src_line", F.lit(1).cast("long")))
    spread = clean.clean_lines(df.repartition(7))
    assert sorted(once.collect()) == sorted(again.collect()) == sorted(spread.collect())


def test_empty_input(spark):
    df = raw(spark, [])
    assert clean.clean_lines(df).count() == 0
    prof = profile.null_profile(df).collect()
    assert all(v == 0 for r in prof for k, v in r.asDict().items() if k != "stage")
    assert profile.raw_violation_counts(df).first()["total_rows"] == 0


def test_null_profile_counts_null_not_nan_or_empty(spark):
    df = raw(spark, [line(price=float("nan"), desc=""), line(desc=None, n=3)])
    before = {r["stage"]: r for r in profile.null_profile(df).collect()}["before"]
    assert before["UnitPrice"] == 0 and before["Description"] == 1


def test_null_rows_keep_only_nulls(spark):
    df = raw(spark, [line(cust=None), line(n=3), line(price=float("nan"), n=4)])
    assert [r["src_line"] for r in profile.null_rows(df, "CustomerID").collect()] == [2]
    assert profile.null_rows(df, "UnitPrice").count() == 0


def test_accounting_counts_each_line_number_once_and_combines_them_before_the_shuffle(spark):
    numbers = [-1, 0, 1, 2, 63, 64, 65, 65, 4_000_000_000]
    df = raw(spark, [line(n=n) for n in numbers] + [line(n=2, cust=None), line(n=7, src="b.csv", cust=None)])
    out = profile.clean_accounting(df)
    rows = {r["src_file"]: r for r in out.collect()}
    a, b = rows["store-000/2026-01-02.csv"], rows["b.csv"]
    assert (a["raw_rows"], a["distinct_lines"], a["rejected_rows"], a["kept_rows"], a["first_keys"]) == (10, 8, 1, 9, 1)
    assert (b["raw_rows"], b["distinct_lines"], b["rejected_rows"], b["kept_rows"], b["first_keys"]) == (1, 1, 1, 0, 0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # no aggregate keeps one group for each single line
    assert not [p for p in plan.splitlines() if "Aggregate(keys=[" in p and "src_line#" in p.split("functions=")[0] and "shiftright" not in p]


def test_only_lines_of_repeated_keys_are_shuffled(spark):
    # made-up lines: one key in ten occurs twice, and one occurs 500 times
    lines = spark.range(4000).selectExpr(
        "CASE WHEN id < 500 THEN 'hot' ELSE concat('i', id % 3650) END AS InvoiceNo", "'A' AS StockCode", "1 AS Quantity",
        "TIMESTAMP_NTZ'2027-01-02 03:04:05' AS InvoiceDate", "7 AS CustomerID",
        "CASE WHEN id % 7 > 0 THEN concat('d', id % 11) END AS Description", "id / 8D AS UnitPrice", "'X' AS Country",
    )
    got = clean.dedup_rare_repeats(lines, rows_as="n")
    want = clean.dedup_first(lines, rows_as="n")
    assert compare.diff(got.select(*want.columns).collect(), want.collect()) == ""
    assert got.agg(F.sum("n")).first()[0] == 4000
    passed = []
    first = clean.dedup_first
    clean.dedup_first = lambda some, *args, **named: passed.append(some.count()) or first(some, *args, **named)
    try:
        clean.dedup_rare_repeats(lines)
    finally:
        clean.dedup_first = first
    repeated = want.where("n > 1").agg(F.sum("n")).first()[0]
    assert repeated <= passed[0] < repeated + 50


def test_a_large_table_is_cleaned_to_the_same_lines_with_less_shuffled(spark):
    rows = [line(n=1), line(desc="CUP", n=2), line(code=" 10001 ", desc=None, n=3), line(cust=None, n=4)]
    lines = raw(spark, rows + [line(inv=f"6{k:05}", n=k) for k in range(50)])
    got = clean.clean_large_table(lines)
    want = clean.clean_lines(lines).collect()
    assert len(want) == 51 and compare.diff(got.collect(), want) == ""


def test_checked_lines_are_the_kept_and_the_rejected_ones(spark):
    rows = [line(n=1), line(inv=" \t", n=2), line(date="soon", n=3), line(cust=None, n=4), line(code="\r10 \n", desc="", n=5), line(desc="!x\t", n=6)]
    lines = raw(spark, rows)
    checked = clean.checked_lines(lines)
    kept = checked.where("NOT rejected").select(*TRANSACTION_COLUMNS)
    assert compare.diff(kept.collect(), clean.kept_lines(lines).select(*TRANSACTION_COLUMNS).collect()) == ""
    rejected = checked.where("rejected").select("delivered.*", clean.missing_key_columns().alias("reasons"))
    assert rejected.count() == 3 and compare.diff(rejected.collect(), clean.rejected_lines(lines).collect()) == ""


def test_cleaning_parses_every_date_once(spark, scratch_dir, monkeypatch):
    parsed = []
    parse = clean.from_prefix
    monkeypatch.setattr(clean, "from_prefix", lambda prefix: parsed.append(prefix) or parse(prefix))
    run = jobs.run_cleaning(raw(spark, [line(n=1), line(date="soon", n=2)]), f"{scratch_dir}/clean", f"{scratch_dir}/rejected")
    assert (run.clean_rows, run.rejected_rows, len(parsed)) == (1, 1, 1)
