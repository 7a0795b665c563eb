"""Streams over nightly extract files: stopping after some nights and
restarting from the checkpoint gives the batch result, with nothing applied
twice or skipped."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import diff, rows_of
from conftest import data_dir
from tillstock.plans import loads, sales
from tillstock.plans.inputs import Inputs
from tillstock.sources.staging import read_staging
from tillstock.streaming import ledger


def _land(spark, staging_dir, table, folder, days):
    """Write the given extract dates as one file each, file times in date order."""
    staged = read_staging(spark, staging_dir, table).withColumn("_day", F.to_date("extracted_at"))
    staged = staged.filter(F.col("_day").isin(days))
    tmp = tempfile.mkdtemp(prefix="landing-tmp-")
    staged.repartition("_day").write.mode("overwrite").partitionBy("_day").parquet(tmp)
    for name in sorted(os.listdir(tmp)):
        if not name.startswith("_day="):
            continue
        day = dt.date.fromisoformat(name.split("=", 1)[1])
        target = os.path.join(folder, f"extract_date={day.isoformat()}")
        os.makedirs(target, exist_ok=True)
        stamp = dt.datetime(2000, 1, 1).timestamp() + (day - dt.date(2000, 1, 1)).days * 86400
        for f in os.listdir(os.path.join(tmp, name)):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f)
                shutil.copyfile(os.path.join(tmp, name, f), dst)
                os.utime(dst, (stamp, stamp))


def test_ledger_stream_restarts_to_the_batch_result(spark):
    staging = data_dir("sf0.001")
    table = "item_ledger_entries"
    days = sorted(r[0] for r in read_staging(spark, staging, table)
                  .select(F.to_date("extracted_at")).distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    warehouse = tempfile.mkdtemp(prefix="stream-wh-")
    _land(spark, staging, table, landing, days[: len(days) // 2])
    partial = ledger.stream_ledger_upsert(spark, landing, warehouse)
    assert partial.count() > 0
    _land(spark, staging, table, landing, days[len(days) // 2:])
    final = ledger.stream_ledger_upsert(spark, landing, warehouse)
    again = ledger.stream_ledger_upsert(spark, landing, warehouse)
    batch = loads.run_load(spark, staging, table, tempfile.mkdtemp(prefix="wh-"))
    for got in (final, again):
        a, b = rows_of(got.select(*batch.columns)), rows_of(batch)
        problem = diff(a[0], a[1], b[0], b[1])
        assert not problem, problem


def test_stock_on_hand_stream_counts_each_entry_once(spark):
    staging = data_dir("sf0.001")
    table = "item_ledger_entries"
    days = sorted(r[0] for r in read_staging(spark, staging, table)
                  .select(F.to_date("extracted_at")).distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    warehouse = tempfile.mkdtemp(prefix="stream-wh-")
    _land(spark, staging, table, landing, days[: len(days) // 3])
    ledger.stream_stock_on_hand(spark, landing, warehouse)
    _land(spark, staging, table, landing, days[len(days) // 3:])
    got = ledger.stream_stock_on_hand(spark, landing, warehouse)
    from tillstock import jobs
    want = jobs.stock_on_hand(spark, staging).select(*got.columns)
    a, b = rows_of(got), rows_of(want)
    problem = diff(a[0], a[1], b[0], b[1])
    assert not problem, problem


def test_daily_sales_stream_equals_the_batch_job(spark):
    from tillstock import jobs
    staging = data_dir("sf0.001")
    table = "pos_sales_entries"
    days = sorted(r[0] for r in read_staging(spark, staging, table)
                  .select(F.to_date("extracted_at")).distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    warehouse = tempfile.mkdtemp(prefix="stream-wh-")
    _land(spark, staging, table, landing, days[: len(days) // 2])
    ledger.stream_store_daily_sales(spark, landing, warehouse, files_per_batch=200)
    landed = read_staging(spark, staging, table).where(F.to_date("extracted_at").isin(days[: len(days) // 2]))
    half = sales.store_daily_sales(Inputs(spark, staging, documents={table: landed}))
    a, b = rows_of(ledger.read_store_daily_sales(spark, warehouse)), rows_of(half)
    assert not diff(a[0], a[1], b[0], b[1])  # up to date before the rest lands
    _land(spark, staging, table, landing, days[len(days) // 2:])
    got = ledger.stream_store_daily_sales(spark, landing, warehouse)
    a, b = rows_of(got), rows_of(jobs.store_daily_sales(spark, staging).select(*got.columns))
    problem = diff(a[0], a[1], b[0], b[1])
    assert not problem, problem
