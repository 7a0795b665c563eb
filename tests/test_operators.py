"""Operators on small rows built by the tests, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from tillstock.operators.chains import resolve_chains
from tillstock.operators.keys import assign_surrogate_keys
from tillstock.operators.merge import MergeSpec, action_counts, merge


def brute_chain(pointers: dict, start):
    seen = [start]
    cur = start
    while True:
        nxt = pointers.get(cur)
        if nxt is None or nxt == 0 or nxt not in pointers or nxt in seen:
            return cur, len(seen) - 1
        seen.append(nxt)
        cur = nxt


def test_chains_with_tails_cycles_and_self_loops(spark):
    # groups: a plain chain, a cycle with a tail, a self loop, a missing target, a NULL pointer
    pointers = {
        "g1": {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 2},
        "g2": {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 6, 7: 99, 8: None, 9: 8},
    }
    rows = [(g, n, p) for g, m in pointers.items() for n, p in m.items()]
    df = spark.createDataFrame(rows, "g string, n long, p long")
    got = {(r["g"], r["n"]): (r["root"], r["hops"]) for r in resolve_chains(df, ["g"], "n", "p").collect()}
    want = {(g, n): brute_chain(m, n) for g, m in pointers.items() for n in m}
    assert got == want


def test_surrogate_keys_dense_unique_and_repeatable(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 501).alias("k"))
    a = assign_surrogate_keys(df, "sk", [F.col("k")], ["k"], start=100, bucket_bits=3)
    keys = sorted(r["sk"] for r in a.collect())
    assert keys == list(range(101, 601))
    b = assign_surrogate_keys(df.repartition(5), "sk", [F.col("k")], ["k"], start=100, bucket_bits=9)
    assert {r["k"]: r["sk"] for r in a.collect()} == {r["k"]: r["sk"] for r in b.collect()}


SCHEMA = "k string, v long, name string, extracted_at timestamp_ntz"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def t(day, hour=2):
    return dt.datetime(2024, 1, day, hour)


def test_if_newer_ignores_equal_and_older_versions(spark):
    src = _rows(spark, [("a", 2, "first", t(1)), ("a", 2, "same version", t(2)), ("a", 1, "stale", t(3)),
                        ("b", 1, "b1", t(2)), ("b", 3, "b3", t(2, 3)), (None, 1, "null key", t(1)),
                        (None, 1, "null key", t(2))])
    spec = MergeSpec(keys=("k",), mode="if_newer", columns=("k", "v", "name"), version="v")
    res = merge(None, src, spec)
    got = sorted((r["k"] or "", r["name"]) for r in res.table.collect())
    assert got == [("", "null key"), ("", "null key"), ("a", "first"), ("b", "b3")]
    counts = {r["extract_date"].day: (r["inserted"], r["updated"], r["ignored"])
              for r in action_counts(res.actions).collect()}
    assert counts == {1: (2, 0, 0), 2: (2, 0, 1), 3: (0, 0, 1)}


def test_if_changed_null_to_blank_is_no_change(spark):
    src = _rows(spark, [("a", 1, None, t(1)), ("a", 1, "", t(2)), ("a", 1, "x", t(3)), ("a", 1, "", t(4))])
    spec = MergeSpec(keys=("k",), mode="if_changed", columns=("k", "v", "name"), version="v")
    rows = merge(None, src, spec).table.collect()
    assert [(r["k"], r["name"]) for r in rows] == [("a", "")]
    # the stored row is the first of the last run of equal rows
    src2 = _rows(spark, [("a", 1, None, t(1)), ("a", 1, "", t(2))])
    assert [r["name"] for r in merge(None, src2, spec).table.collect()] == [None]


def test_watched_change_with_plain_inequality(spark):
    # a NULL version never counts as a change under a plain inequality
    src = _rows(spark, [("a", 1, "n", t(1)), ("a", None, "n", t(2)), ("a", 2, "n", t(3)), ("a", 2, "m", t(4))])
    spec = MergeSpec(keys=("k",), mode="if_watched_changed", columns=("k", "v", "name"),
                     strict_compare=("v",), compare=("name",), surrogate_key="sk", version="v")
    res = merge(None, src, spec)
    rows = res.table.collect()
    assert [(r["v"], r["name"], r["sk"]) for r in rows] == [(2, "m", 1)]
    counts = {r["extract_date"].day: (r["updated"], r["unchanged"]) for r in action_counts(res.actions).collect()}
    assert counts == {1: (0, 0), 2: (0, 1), 3: (1, 0), 4: (1, 0)}


def test_overwrite_keeps_last_batch_even_if_older_and_partial_columns(spark):
    target = spark.createDataFrame([("a", 5, "kept", "t-only")], "k string, v long, name string, extra string")
    src = spark.createDataFrame([("a", 3, "older", "ignored", t(1)), ("c", 1, "new", "ignored", t(1))],
                                "k string, v long, name string, extra string, extracted_at timestamp_ntz")
    spec = MergeSpec(keys=("k",), mode="overwrite", columns=("k", "v", "name", "extra"),
                     loaded_columns=("k", "v", "name"), version="v")
    got = sorted(tuple(r) for r in merge(target, src, spec).table.collect())
    assert got == [("a", 3, "older", "t-only"), ("c", 1, "new", None)]


def test_delete_missing_drops_keys_absent_from_a_full_extract(spark):
    target = spark.createDataFrame([("a", 1, "old a"), ("b", 1, "old b")], "k string, v long, name string")
    src = _rows(spark, [("a", 2, "new a", t(1))])
    keep = MergeSpec(keys=("k",), mode="if_newer", columns=("k", "v", "name"), version="v")
    drop = MergeSpec(keys=("k",), mode="if_newer", columns=("k", "v", "name"), version="v", delete_missing=True)
    assert sorted(r["name"] for r in merge(target, src, keep).table.collect()) == ["new a", "old b"]
    assert [r["name"] for r in merge(target, src, drop).table.collect()] == ["new a"]
