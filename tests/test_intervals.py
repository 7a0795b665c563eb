"""Joins on time and exclusion by SQL's NULL rule, against brute force over small rows."""

import datetime as dt
import random

import duckdb
import pytest

from tillstock.operators.exclusion import not_in
from tillstock.operators.intervals import NO_END, join_overlapping, join_valid

DAY = dt.date(2024, 1, 1)


def day(pick, spread=400):
    return None if pick.random() < 0.05 else DAY + dt.timedelta(days=pick.randrange(spread))


def key(pick):
    return pick.choice(["hot", "hot", "hot", "a", "b", None])


def spans(seed, number, length):
    """Made-up spans: NULL keys and ends, some that end before they start, some open ones."""
    pick, rows = random.Random(seed), []
    for i in range(number):
        start = day(pick)
        end = NO_END if pick.random() < 0.1 else start and start + dt.timedelta(days=pick.randrange(-3, length))
        rows.append((i, key(pick), dt.date(1, 1, 1) if pick.random() < 0.05 else start, end))
    return rows


def meet(a, b):
    return a[1] is not None and a[1] == b[1] and None not in (*a[2:], *b[2:]) and a[2] <= a[3] and b[2] <= b[3] and max(a[2], b[2]) <= min(a[3], b[3])


@pytest.mark.parametrize("bin_days", [1, 64, 5000])
def test_every_overlap_once(spark, bin_days):
    left, right = spans(1, 80, 200), spans(2, 80, 30)
    left = [row for row in left if row[2] != dt.date(1, 1, 1) and row[3] != NO_END]  # these decide how far the bins reach
    joined = join_overlapping(spark.createDataFrame(left, "l int, k string, a date, b date"),
                              spark.createDataFrame(right, "r int, k string, c date, d date"), ["k"], ("a", "b"), ("c", "d"), bin_days=bin_days)
    assert joined.columns == ["l", "k", "a", "b", "r", "c", "d"]
    assert sorted((row.l, row.r) for row in joined.collect()) == sorted((a[0], b[0]) for a in left for b in right if meet(a, b))


def test_rows_without_a_match_stay(spark):
    pick = random.Random(3)
    left, right = [(i, key(pick), day(pick)) for i in range(200)], spans(4, 60, 40)
    rows, prices = spark.createDataFrame(left, "l int, k string, a date"), spark.createDataFrame(right, "r int, k string, c date, d date")
    found = join_overlapping(rows, prices, ["k"], ("a", "a"), ("c", "d"), "left")
    expected = []
    for row in left:
        hits = [b[0] for b in right if meet((*row, row[2]), b)]
        expected += [(row[0], hit) for hit in hits or [-1]]
    assert sorted((row.l, -1 if row.r is None else row.r) for row in found.collect()) == sorted(expected)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    assert not join_overlapping(rows.where("false"), prices, ["k"], ("a", "a"), ("c", "d"), "left").collect()
    assert join_overlapping(rows, prices.where("false"), ["k"], ("a", "a"), ("c", "d"), "left").count() == 200
    with pytest.raises(ValueError, match="left"):
        join_overlapping(prices, rows, ["k"], ("c", "d"), ("a", "a"), "left")


def test_version_valid_on_a_day(spark):
    pick = random.Random(5)
    left = [(i, key(pick), day(pick)) for i in range(300)]
    versions = [(key(pick), pick.choice([None, *range(12)]), day(pick), i) for i in range(40)]
    versions += versions[:10]
    found = join_valid(spark.createDataFrame(left, "l int, k string, at date"),
                       spark.createDataFrame(versions, "k string, version int, since date, cost int"), ["k"], "at", "since", ["version", "cost"])
    for row in found.collect():
        known = [(-1 if v is None else v, c) for k, v, since, c in versions if None not in (k, since, row.at) and k == row.k and since <= row.at]
        assert row.cost == (max(known)[1] if known else None)
    assert found.count() == len(left)


@pytest.mark.parametrize("values", [[], [("x", "a"), ("x", "b")], [("x", "a"), ("y", None)], [("x", None)], [(None, "a"), ("y", "c")]])
@pytest.mark.parametrize("within", [False, True])
def test_not_in_as_sql_has_it(spark, values, within):
    rows = [(i, g, v) for i, (g, v) in enumerate((g, v) for g in ("x", "y", None) for v in ("a", "b", "c", None))]
    con = duckdb.connect()
    con.execute("CREATE TABLE r (i INT, g TEXT, v TEXT)")
    con.execute("CREATE TABLE l (g TEXT, v TEXT)")
    con.executemany("INSERT INTO r VALUES (?, ?, ?)", rows)
    if values:
        con.executemany("INSERT INTO l VALUES (?, ?)", values)
    same = "WHERE l.g IS NOT DISTINCT FROM r.g" if within else ""
    expected = con.execute(f"SELECT i FROM r WHERE v NOT IN (SELECT v FROM l {same}) ORDER BY i").fetchall()
    listed = spark.createDataFrame(values, "g string, v string")
    found = not_in(spark.createDataFrame(rows, "i int, g string, v string"), "v", listed if within else listed.select("v"), ("g",) if within else ())
    assert found.columns == ["i", "g", "v"]
    assert sorted((row.i,) for row in found.collect()) == expected
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_valued_elsewhere_still_costs(spark, tmp_path):
    """The ledger fact counts value rows at other locations; the stock report counts only those at the entry's own."""
    from tillstock.plans import stock
    from tillstock.plans.inputs import Inputs
    from tillstock.sources.staging import empty_table
    inp = Inputs(spark, str(tmp_path))
    entry = empty_table(spark, "item_ledger_entries").select("company_name", "location_code", "item_no", "variant_code", "entry_no")
    inp._current["item_ledger_entries"] = spark.createDataFrame([("c", "A", "i", "", 1)], entry.schema)
    inp._current["value_entries"] = spark.createDataFrame(
        [("c", place, "i", "", 1, 5, 2) for place in "AB"],
        "company_name string, location_code string, item_no string, variant_code string, item_ledger_entry_no long, cost_amount_actual int, cost_amount_expected int")
    assert [row._actual for row in stock.ledger_with_costs(inp, ("company_name", "item_no", "variant_code")).collect()] == [10]
    assert [row._actual for row in stock.ledger_with_costs(inp).collect()] == [5]
