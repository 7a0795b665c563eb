"""Physical plans: built-in operators only, no single-partition step over
fact rows, and one ledger scan for the ledger measures."""

import pytest

from conftest import data_dir
from tillstock import jobs
from tillstock.operators.current import current_rows
from tillstock.operators.merge import merge
from tillstock.plans.loads import LOADS
from tillstock.sources.schemas import KEYS
from tillstock.sources.staging import read_staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAIN = ["stock_on_hand", "movement_dates", "weekly_sales_pivot", "unposted_pos_sales", "store_daily_sales",
         "fifo_remaining_check", "goods_in_transit", "weekly_item_pricing", "ledger_cost_reconciliation",
         "top_selling_items", "dedupe_price_starts"]


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_and_no_single_partition(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for python_op in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_op not in plan
    assert "SinglePartition" not in plan


def test_ledger_measures_scan_the_ledger_once(spark):
    plan = _plan(jobs.stock_on_hand(spark, data_dir("sf0.01")))
    assert plan.count("item_ledger_entries.parquet") == 1
    assert plan.count("value_entries.parquet") == 1


def test_whole_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = read_staging(spark, data_dir("sf0.001"), "pos_entry_status")
    table = merge(None, rows, LOADS["pos_entry_status"].merge, counted=False).table
    for df, exchanges in ((current_rows(rows, KEYS["pos_entry_status"]), 1), (table, 2)):  # the second: rows without a key
        plan = _plan(df)
        assert plan.count("Exchange") == exchanges
        assert "Sort" not in plan.rsplit("Exchange", 1)[1]
