"""Batch upserts: the one-job merge equals applying each nightly batch in
turn, row by row; reruns and incremental runs change nothing."""

import datetime as dt
import decimal
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillstock.operators.merge import NULL_DAY, NULL_TIME, action_counts, merge
from tillstock.plans import loads
from tillstock.sources.nights import Nights
from tillstock.sources.staging import read_staging


def _norm(value, kind):
    if value is not None:
        return value
    return {"str": "", "num": decimal.Decimal(0), "time": NULL_TIME, "day": NULL_DAY, "int": 0}[kind]


def simulate(rows, spec, types):
    """Apply batches in date order with the plain rules, one row at a time."""
    m = spec.merge
    keys = list(m.keys)
    batches = {}
    for r in rows:
        batches.setdefault(r["extracted_at"].date(), []).append(r)
    stored, loose = {}, []

    def order_key(r):
        v = r[m.version]
        return (v is not None, v if v is not None else 0, r["extracted_at"])

    for day in sorted(batches):
        picked = {}
        for r in batches[day]:
            k = tuple(r[c] for c in keys)
            has_null = any(x is None for x in k)
            if has_null and not m.collapse_null_keys:
                loose.append(r)
                continue
            if k not in picked or order_key(r) > order_key(picked[k]):
                picked[k] = r
        for k, r in picked.items():
            if any(x is None for x in k):
                loose.append(r)
                continue
            if m.transform is not None and "item_tracking" in r and r["item_tracking"] is not None:
                r = dict(r, item_tracking=r["item_tracking"].replace("_x0020_", " "))
            if k not in stored:
                stored[k] = r
                continue
            s = stored[k]
            if m.mode == "overwrite":
                stored[k] = r
            elif m.mode == "if_newer":
                if s[m.version] is not None and r[m.version] is not None and r[m.version] > s[m.version]:
                    stored[k] = r
            else:
                compare = list(m.compare) or [c for c in m.columns if c not in keys and c != m.landed]
                changed = any(_norm(s[c], types[c]) != _norm(r[c], types[c]) for c in compare)
                for c in m.strict_compare:
                    if s[c] is not None and r[c] is not None and s[c] != r[c]:
                        changed = True
                if changed:
                    stored[k] = r
    out = list(stored.values()) + loose
    return [tuple(r[c] for c in m.columns) for r in out]


def _types(table_path):
    schema = pq.read_schema(table_path)
    kinds = {}
    for f in schema:
        t = str(f.type)
        kinds[f.name] = ("str" if t == "string" else "time" if t.startswith("timestamp") else
                         "day" if t.startswith("date") else "num" if t.startswith("decimal") else "int")
    return kinds


def _norm_out(t):
    return tuple(float(x) if isinstance(x, decimal.Decimal) else x for x in t)


@pytest.mark.parametrize("table", loads.LOAD_ORDER)
def test_merge_equals_batch_by_batch(spark, table):
    staging_dir = data_dir("sf0.001")
    path = f"{staging_dir}/{table}.parquet"
    rows = pq.read_table(path).to_pylist()
    spec = loads.LOADS[table]
    expected = sorted(map(_norm_out, simulate(rows, spec, _types(path))), key=repr)
    warehouse = tempfile.mkdtemp(prefix="wh-")
    result = loads.run_load(spark, staging_dir, table, warehouse)
    got = sorted((_norm_out(tuple(r[c] for c in spec.merge.columns)) for r in result.collect()), key=repr)
    assert got == expected
    key = spec.merge.surrogate_key
    if key:
        keys = [r[key] for r in result.select(key).collect()]
        assert all(k is not None and k > 0 for k in keys)
        assert len(set(keys)) == len(keys)


def land(rows, folder):
    """Add the rows to the landing folder as new files, and return all that landed there."""
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def bag(df, cols):
    return sorted((_norm_out(tuple(r[c] for c in cols)) for r in df.collect()), key=repr)


def skeys(df, merge_spec):
    rows = df.collect()
    numbers = [r[merge_spec.surrogate_key] for r in rows]
    assert all(numbers) and len(set(numbers)) == len(numbers)
    return {tuple(r[c] for c in merge_spec.keys): n for r, n in zip(rows, numbers, strict=True) if all(r[c] is not None for c in merge_spec.keys)}


@pytest.mark.parametrize(("table", "split"), [
    ("item_cards", "by night"), ("stores", "by night"), ("pos_entry_status", "by night"), ("item_ledger_entries", "within nights"),
    ("item_variants", "within nights"), ("pos_sales_entries", "within nights"), ("sales_prices", "within nights")])
def test_nights_may_land_in_any_parts_and_order(spark, tmp_path, table, split):
    spec, staged = loads.LOADS[table], read_staging(spark, data_dir("sf0.001"), table)
    cols = list(spec.merge.columns)
    if split == "by night":
        lo, hi = staged.agg(F.min(F.to_date("extracted_at")), F.max(F.to_date("extracted_at"))).first()
        first = F.to_date("extracted_at") > F.lit(lo + (hi - lo) / 2)  # the later nights land first
    else:
        first = F.pmod(F.xxhash64(*spec.merge.keys, "system_row_version"), F.lit(2)) == 0
    whole = loads.load_extracts(land(staged, tmp_path / "whole"), spec, f"{tmp_path}/a")
    part = loads.load_extracts(land(staged.where(first), tmp_path / "parts"), spec, f"{tmp_path}/b")
    numbers = skeys(part, spec.merge) if spec.merge.surrogate_key else {}
    extracts = land(staged.where(~first), tmp_path / "parts")
    full = loads.load_extracts(extracts, spec, f"{tmp_path}/b")
    assert bag(full, cols) == bag(whole, cols)
    nights = Nights(spark, f"{tmp_path}/b")
    assert len(nights.loads()) == 2
    if spec.merge.surrogate_key:
        later = skeys(full, spec.merge)
        assert {k: later[k] for k in numbers} == numbers
    if table in ("item_variants", "item_ledger_entries"):
        counts = [sorted(map(tuple, loads.batch_counts(spec, Nights(spark, f"{tmp_path}/{t}")).collect())) for t in "ab"]
        assert counts[0] == counts[1]
        assert sum(c[2] for c in counts[0]) == full.count()
        assert all(sum(c[2:]) <= c[1] for c in counts[0])
        loads.compact_nights(spec, nights)
        again = loads.load_extracts(extracts, spec, f"{tmp_path}/b")
        assert len(nights.loads()) == 1
        assert bag(again, again.columns) == bag(full, full.columns)


def variants(spark, rows):
    """Made-up item variants: (item_no, variant, version, landing day, barcode)."""
    schema = read_staging(spark, data_dir("sf0.001"), "item_variants").schema
    day = dt.datetime(2024, 1, 1, 2)
    values = [{"company_name": "c", "item_no": i, "variant": v, "system_row_version": n, "extracted_at": day + dt.timedelta(days=d), "barcode": b}
              for i, v, n, d, b in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in values], schema)


def test_variants_without_a_whole_key_are_all_inserted(spark, tmp_path):
    spec = loads.LOADS["item_variants"]
    rows = variants(spark, [("i", None, 1, 0, "x"), ("i", None, 1, 0, "x"), ("i", None, 2, 0, "y"), ("i", "v", 1, 0, None), ("i", "v", 1, 1, "")])
    table = loads.load_extracts(land(rows, tmp_path / "in"), spec, f"{tmp_path}/t")
    found = [(r.variant, r.barcode) for r in table.collect()]
    assert sorted(found, key=repr) == sorted([(None, "x"), (None, "x"), (None, "y"), ("v", None)], key=repr)
    numbers = sorted(r[spec.merge.surrogate_key] for r in table.collect())
    assert numbers == [1, 2, 3, 4]
    more = loads.load_extracts(land(variants(spark, [("i", None, 1, 1, "x"), ("j", "v", 1, 1, "")]), tmp_path / "in"), spec, f"{tmp_path}/t")
    assert sorted(r[spec.merge.surrogate_key] for r in more.collect()) == [1, 2, 3, 4, 5, 6]


def test_a_stopped_load_is_taken_again(spark, tmp_path):
    """Rows written without the line that ends a load are not read, and old extracts may be gone."""
    spec = loads.LOADS["item_variants"]
    extracts = land(variants(spark, [("i", None, 1, 0, "x")]), tmp_path / "in")
    loads.load_extracts(extracts, spec, f"{tmp_path}/t")
    variants(spark, [("i", None, 1, 1, "half")]).write.parquet(f"{tmp_path}/t/rows/load=stopped")
    late = land(variants(spark, [("k", "v", 1, 0, "late")]), tmp_path / "elsewhere")
    assert sorted(r.barcode for r in loads.load_extracts(late, spec, f"{tmp_path}/t").collect()) == ["late", "x"]


def test_run_silver_loads_reports_every_target(spark):
    staging_dir = data_dir("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="wh-")
    out = {r["target"]: r for r in loads.run_silver_loads(spark, staging_dir, warehouse).collect()}
    assert set(out) == set(loads.LOAD_ORDER)
    for table, r in out.items():
        assert r["staging_rows"] == pq.read_metadata(f"{staging_dir}/{table}.parquet").num_rows
        assert 0 < r["target_rows"] <= r["staging_rows"]
    again = {r["target"]: r["target_rows"] for r in loads.run_silver_loads(spark, staging_dir, warehouse).collect()}
    assert again == {t: r["target_rows"] for t, r in out.items()}


def test_surrogate_keys_do_not_depend_on_shuffle_partitions(spark, tmp_path):
    staged = read_staging(spark, data_dir("sf0.001"), "item_cards")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("8", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(skeys(loads.load_extracts(staged, loads.LOADS["item_cards"], f"{tmp_path}/{partitions}"), loads.LOADS["item_cards"].merge))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


@pytest.mark.parametrize("table", ["value_entries", "transfer_lines", "pos_entry_status", "stores"])
def test_counts_need_only_the_columns_that_decide(spark, table, tmp_path):
    spec, nights = loads.LOADS[table], Nights(spark, str(tmp_path))
    loads.take_extracts(read_staging(spark, data_dir("sf0.001"), table), spec, nights)
    whole = action_counts(merge(None, nights.read(), replace(spec.merge, surrogate_key=None)).actions)
    counts = loads.batch_counts(spec, nights).drop("staging_rows")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, whole.collect()))
    spared = set(spec.merge.columns) - set(loads._deciding(spec.merge).columns)
    assert bool(spared) == (table != "pos_entry_status")  # there every column decides
