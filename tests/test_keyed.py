"""Jobs with generated surrogate keys: every other column matches its
reference SQL, and keys are positive, unique where promised and never NULL."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of
from conftest import data_dir
from tillstock import jobs
from tillstock.oracles import keyed_queries

KEYED = keyed_queries()
KEY_COLUMNS = {
    "dim_item": ["item_skey"], "dim_store": ["store_skey"], "dim_location": ["location_skey"],
    "ledger_surrogate_keys": ["item_skey", "item_variant_skey", "location_skey"],
    "fact_daily_sales": ["store_skey"], "item_version_history": [],
    "fact_item_ledger": ["company_skey", "item_skey", "item_variant_skey", "location_skey"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_columns_besides_keys(spark, name):
    staging = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, staging)
    duck_cols, duck_rows = duck(staging, KEYED[name])
    if name == "fact_daily_sales":
        stores = jobs.dim_store(spark, staging).select("store_skey", F.col("company_name").alias("_store_company"))
        df = df.join(stores, "store_skey")
    cols = [c for c in duck_cols if c in df.columns]
    spark_cols, spark_rows = rows_of(df.select(*cols))
    problem = diff(spark_cols, spark_rows, duck_cols, duck_rows)
    assert not problem, problem
    for key in KEY_COLUMNS[name]:
        values = [r[0] for r in df.select(key).collect()]
        assert all(v is not None for v in values)
        assert all(v > 0 or v == -9 for v in values)
    if name in ("dim_item", "dim_store", "dim_location"):
        key = KEY_COLUMNS[name][0]
        real = [r[0] for r in df.select(key).collect() if r[0] != -9]
        if name != "dim_location":
            assert len(set(real)) == len(real)


def test_keys_are_stable_between_runs(spark):
    staging = data_dir("sf0.01")
    first = {(r["company_name"], r["no"]): r["item_skey"] for r in jobs.dim_item(spark, staging).collect()}
    second = {(r["company_name"], r["no"]): r["item_skey"] for r in jobs.dim_item(spark, staging).collect()}
    assert first == second


def test_ledger_keys_miss_with_minus_nine(spark):
    staging = data_dir("sf0.01")
    keys = jobs.ledger_surrogate_keys(spark, staging)
    led = jobs.load_item_ledger(spark, staging)
    assert keys.count() == keys.select("company_name", "entry_no").distinct().count()
    missing = keys.join(led.select("company_name", "entry_no", "location_code"), ["company_name", "entry_no"]) \
        .filter(F.col("location_code").isNull())
    assert all(r["location_skey"] == -9 for r in missing.collect())


@pytest.mark.parametrize("name,tolerance", [("approx_distinct_items_per_store", 0.05)])
def test_distinct_items_within_tolerance(spark, name, tolerance):
    staging = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_items_per_store(spark, staging).collect()}
    _, exact = duck(staging, "SELECT company_name, store_no, count(DISTINCT item_no) FROM pos_sales_entries GROUP BY ALL")
    assert len(got) == len(exact)
    for c, s, n in exact:
        assert abs(got[(c, s)] - n) <= tolerance * n


def test_basket_quantiles_within_two_percent(spark):
    staging = data_dir("sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_basket_quantiles(spark, staging).collect()}
    _, exact = duck(staging, """
        WITH p AS (SELECT * FROM pos_sales_entries QUALIFY row_number() OVER (
            PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
            ORDER BY system_row_version DESC, extracted_at DESC) = 1),
        b AS (SELECT company_name, store_no, -sum(net_amount)::DOUBLE AS v FROM p
              GROUP BY company_name, store_no, pos_terminal_no, transaction_no)
        SELECT company_name, store_no, quantile_disc(v, 0.5), quantile_disc(v, 0.9) FROM b GROUP BY ALL""")
    for c, s, p50, p90 in exact:
        g50, g90 = got[(c, s)]
        assert abs(g50 - p50) <= 0.02 * abs(p50) + 1e-9
        assert abs(g90 - p90) <= 0.02 * abs(p90) + 1e-9


def test_top_items_cover_every_heavy_item(spark):
    staging = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_items(spark, staging).collect()}
    _, exact = duck(staging, """
        WITH p AS (SELECT * FROM pos_sales_entries QUALIFY row_number() OVER (
            PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
            ORDER BY system_row_version DESC, extracted_at DESC) = 1),
        u AS (SELECT company_name, item_no, -sum(quantity)::DOUBLE AS units FROM p GROUP BY ALL)
        SELECT company_name, item_no, units, (SELECT sum(units) FROM u) FROM u""")
    for c, i, units, total in exact:
        if units >= 0.01 * total:
            assert abs(got[(c, i)] - units) <= 0.001 * total
        if units < 0.009 * total:
            assert (c, i) not in got


def test_reports_can_read_the_conformed_tables(spark):
    from tillstock.plans import stock
    from tillstock.plans.inputs import Inputs
    staging = data_dir("sf0.001")
    plain = stock.stock_on_hand(Inputs(spark, staging))
    conformed = stock.stock_on_hand(Inputs(spark, staging, from_conformed=True))
    assert conformed.schema == plain.schema
    assert conformed.count() > 0
    led = jobs.load_item_ledger(spark, staging)
    total = led.agg(F.sum("quantity")).first()[0]
    assert conformed.agg(F.sum("qty_on_hand")).first()[0] == total


def test_ledger_fact_has_every_column_once(spark):
    columns = jobs.fact_item_ledger(spark, data_dir("sf0.001")).columns
    assert len(columns) == len(set(columns)) == 73
    assert columns[:4] == ["company_skey", "item_skey", "item_variant_skey", "location_skey"]
