"""Keys, similar descriptions, pages and periods against plain searches over all possibilities."""

import datetime as dt
import random
from itertools import combinations

import compare
import pytest
from tillroll.operators import approx, drift, keys, running, similar, star
from tillroll.plans import jobs, reports, reports_sql


def brute_keys(rows, columns):
    found = []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            # repr makes NaN equal to NaN
            if not any(set(k) <= set(s) for k in found) and len({repr([r[c] for c in s]) for r in rows}) == len(rows):
                found.append(s)
    return {tuple(columns[c] for c in s) for s in found}


@pytest.mark.parametrize("seed", range(4))
def test_keys_equal_a_search_over_all_column_sets(spark, seed, monkeypatch):
    monkeypatch.setattr(keys, "PROBE_ROWS", 5)
    rng = random.Random(seed)
    value = lambda k: rng.choice([None, float("nan"), *map(float, range(k))])
    rows = list({repr(r): r for r in [(value(12), value(3), value(5), value(30)) for _ in range(40)]}.values())
    table = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = keys.smallest_keys(table)
    assert len(found) == len(set(found)) and set(found) == brute_keys(rows, table.columns)


def test_sets_found_by_hash_agree_as_in_group_by(spark):
    rows = [(None, 1, 0.0), (1, None, -0.0), (2, 2, float("nan")), (3, 2, float("nan"))]
    table = spark.createDataFrame(rows, "a int, b int, c double")
    sets = [s for size in (1, 2, 3) for s in combinations(table.columns, size)]
    assert keys.repeated_sets_by_hash(table, sets) == {("b",), ("c",), ("b", "c")} == keys.repeated_sets(table, sets)


def test_counting_a_key_shuffles_hashes_only(spark, monkeypatch):
    counted = []
    exact = keys.repeated_sets
    monkeypatch.setattr(keys, "repeated_sets", lambda rows, sets: counted.append(rows.count() if sets else 0) or exact(rows, sets))
    table = spark.range(20_000).selectExpr("id div 2 as a", "id % 2 as b", "if(id = 7, 5, id) as c").checkpoint()
    # two odd rows share their c, so only a tells them apart
    assert set(keys.smallest_keys(table)) == {("a", "b"), ("a", "c")}
    assert max(counted) < 5_000


def test_keys_of_tiny_and_repeated_tables(spark):
    table = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    assert keys.smallest_keys(table) == []
    for rows in (table.limit(0), table.limit(1)):
        assert keys.smallest_keys(rows) == [("a",), ("b",)]
    assert [tuple(r) for r in keys.key_report({"t": table, "one": table.limit(1)}).collect()] == [("one", "a", 0), ("one", "b", 1)]


def test_key_discovery_equals_a_search_over_all_column_sets(spark):
    folder = compare.tables_dir("odd")
    found = jobs.key_discovery(spark, folder).collect()
    for name, table in {"clean_lines": reports.clean_lines(spark, folder), **star.star_tables(reports.clean_lines(spark, folder))}.items():
        rows = table.collect()
        want = {(",".join(k), sum(any(r[c] is None for c in k) for r in rows)) for k in brute_keys(rows, table.columns)}
        assert {(r.key_columns, r.null_rows) for r in found if r.table_name == name} == want


def test_similar_products_at_the_limit(spark):
    stock = [("A", "Red  MUG, large blue!"), ("B", "blue mug large red x"), ("C", "mug"), ("c", "Mug mug."), ("D", None), ("E", "..."), ("A", "mug")]
    stock += [("F", "ΟΔΟΣ 5"), ("G", "5 οδος"), ("H", " ".join(f"w{k}" for k in range(3000))), ("I", " ".join(f"W{k}" for k in range(2400)))]
    found = similar.similar_products(spark.createDataFrame(stock, "StockCode string, Description string"))
    assert {tuple(r) for r in found.collect()} == {("A", "B", 0.8), ("A", "C", 1.0), ("A", "c", 1.0), ("C", "c", 1.0), ("F", "G", 1.0), ("H", "I", 0.8)}


@pytest.mark.parametrize("percent", [50, 67, 80, 100])
def test_similar_sets_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    sets = {tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 8)))) for _ in range(150)}
    sets = list(enumerate(sorted(sets)))
    share = lambda x, y: len(set(x) & set(y)) / len(set(x) | set(y))
    want = {(a, b, share(x, y)) for a, x in sets for b, y in sets if a < b and len(set(x) & set(y)) * 100 >= percent * len(set(x) | set(y))}
    found = similar.similar_sets(spark.createDataFrame([(a, list(x)) for a, x in sets], "id long, words array<string>"), percent)
    assert {tuple(r) for r in found.collect()} == want


def test_running_totals_reach_over_pieces(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, 'small', 'large') as name", "id", "id % 7 as n")
    found = running.running_totals(rows, ("name",), ("id",), ("n",)).orderBy("id").collect()
    totals = {"small": 0, "large": 0}
    for r in found:
        totals[r.name] += r.n
        assert r.running_n == totals[r.name]
    assert len(found) == 20_000


def test_pages_give_the_whole_history_in_order(spark):
    folder = compare.tables_dir("odd")
    want = {r.CustomerID: r.lines for r in reports.orders_by_customer(spark, folder).collect()}
    got = {}
    for r in reports.order_history_pages(spark, folder, page_lines=7).orderBy("CustomerID", "page").collect():
        earlier = got.setdefault(r.CustomerID, [])
        assert len(earlier) == 7 * r.page and 1 <= len(r.lines) <= 7
        earlier += r.lines
    assert got == want


def test_customers_of_periods_within_five_percent(spark):
    folder = compare.tables_dir("sf0.001")
    exact = {(last, days): n for last, days, n in compare.duckdb_rows(reports_sql.DISTINCT_CUSTOMERS_ANY_PERIOD, folder)}
    found = {(r.last_day, r.days): r.customers_est for r in jobs.distinct_customers_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - n) <= 0.05 * n for p, n in exact.items())


def test_periods_over_days_without_lines(spark):
    days = [dt.datetime(1969, 12, 20), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 3), dt.datetime(1970, 1, 4), dt.datetime(1970, 3, 1)]
    lines = [(d, c) for k, d in enumerate(days) for c in (k, k + 1)]
    daily = approx.daily_customers(spark.createDataFrame(lines, "InvoiceDate timestamp_ntz, CustomerID int")).checkpoint()
    for r in approx.customers_of_periods(daily, [1, 2, 3, 4, 15, 90]).collect():
        first = r.last_day - dt.timedelta(days=r.days - 1)
        assert round(r.customers_est) == len({c for d, c in lines if first <= d.date() <= r.last_day}), r


def test_a_planted_price_shift_is_found(spark):
    lines = [(f"shop/{day}.csv", 1 + k % 5, (3.0 if day == 3 else 1.0) * (1 + k % 10)) for day in (1, 2, 3) for k in range(100)]
    lines += [("other.csv", None, float("nan")), ("other2.csv", 1, None), ("shop/2.csv", None, None)]
    raw = spark.createDataFrame(lines, "src_file string, Quantity int, UnitPrice double")
    found = {(r.src_file, r.column_name): r for r in drift.delivery_drift(raw.union(raw.where("src_file = 'shop/1.csv'"))).collect()}
    assert found.keys() == {(f, c) for f in ("shop/2.csv", "shop/3.csv", "other2.csv") for c in ("Quantity", "UnitPrice")}
    assert found["shop/2.csv", "UnitPrice"].distance == 0 == found["shop/3.csv", "Quantity"].distance
    assert found["shop/3.csv", "UnitPrice"].distance == pytest.approx(0.7)
    assert found["shop/2.csv", "Quantity"].missing_share == pytest.approx(1 / 101)
    assert found["other2.csv", "Quantity"].distance is None and found["other2.csv", "Quantity"].previous_missing_share == 1
