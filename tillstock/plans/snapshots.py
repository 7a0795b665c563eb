"""Weekly closing stock: a periodic snapshot per stock key and week.

Every key gets a row for each week from its first dated ledger row through
as_of's week, with no gaps.  Ledger rows are summed per key and week first;
the closing balance is a running sum over a key's active weeks (a window
bounded by the number of weeks, not by ledger rows); then each active week is
exploded forward over the quiet weeks up to the next active one, inside the
same partition, so the dense key-by-week rows are never shuffled to be made.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from tillstock.functions.dates import lit_date, parse_text_date, py_week_start, week_start
from tillstock.functions.numbers import MONEY
from tillstock.plans import loads
from tillstock.plans.inputs import K, Inputs
from tillstock.plans.pricing import weekly_item_pricing
from tillstock.plans.stock import ledger_with_costs
from tillstock.sources.nights import Nights
from tillstock.sources.tables import path_exists, write_partitions

SNAPSHOT_COLUMNS = ("company_name", "location_code", "item_no", "variant_code", "week_start", "qty", "cost",
                    "cost_actual", "closing_qty", "item_price", "variant_price")


def closing_spans(inp: Inputs, since: dt.date | None = None, opening: DataFrame | None = None) -> DataFrame:
    """Per stock key and active week: the week's sums, the closing balance,
    and the last quiet week (``_upto``) that shares that closing balance.

    With ``since``, only weeks from then on are summed, on top of the
    ``opening`` balances (``closing_qty``) of the week before.
    """
    s = inp.settings
    last_week = py_week_start(s.as_of, s.week_start)
    rows = (ledger_with_costs(inp).withColumn("_d", parse_text_date("posting_date"))
            .filter(F.col("_d").isNotNull())
            .withColumn("week_start", week_start("_d", s.week_start))
            .filter(F.col("week_start") <= lit_date(last_week)))
    if since:
        rows = rows.filter(F.col("week_start") >= lit_date(since))
    zero = F.lit(0).cast(MONEY)
    weekly = (rows.groupBy(*K, "week_start")
              .agg(F.coalesce(F.sum("quantity"), zero).alias("qty"),
                   F.coalesce(F.sum(F.col("_actual") + F.col("_expected")), zero).alias("cost"),
                   F.coalesce(F.sum("_actual"), zero).alias("cost_actual")))
    if opening is not None:
        weekly = weekly.unionByName(opening.select(*K, "week_start", F.col("closing_qty").alias("qty"), zero.alias("cost"), zero.alias("cost_actual")))
    by_key = Window.partitionBy(*K).orderBy("week_start")
    running = by_key.rowsBetween(Window.unboundedPreceding, 0)
    upto = F.coalesce(F.date_sub(F.lead("week_start").over(by_key), 7), lit_date(last_week))
    return weekly.withColumn("closing_qty", F.sum("qty").over(running)).withColumn("_upto", upto)


def _dense(spans: DataFrame) -> DataFrame:
    """A row for every week: each active week also stands for the quiet ones up to the next."""
    zero = F.lit(0).cast(MONEY)
    filled = spans.select(
        *K, F.explode(F.sequence("week_start", "_upto", F.expr("INTERVAL 7 DAYS"))).alias("_week"),
        "week_start", "qty", "cost", "cost_actual", "closing_qty")
    active = F.col("_week") == F.col("week_start")
    return filled.select(
        *K, F.col("_week").alias("week_start"),
        *[F.when(active, F.col(c)).otherwise(zero).cast(MONEY).alias(c) for c in ("qty", "cost", "cost_actual")],
        F.col("closing_qty").cast(MONEY).alias("closing_qty"))


def _priced(inp: Inputs, weeks: DataFrame) -> DataFrame:
    prices = weekly_item_pricing(inp).withColumn("week_start", week_start("date_day", inp.settings.week_start)).select(
        "company_name", "item_no", "variant_code", "week_start", "item_price", "variant_price")
    return weeks.join(prices, ["company_name", "item_no", "variant_code", "week_start"], "left").select(*SNAPSHOT_COLUMNS)


def weekly_closing_stock(inp: Inputs) -> DataFrame:
    """Weekly movement, cost and closing balance per stock key, with that week's prices."""
    return _priced(inp, _dense(closing_spans(inp)))


SNAPSHOT_DDL = ("company_name string, location_code string, item_no string, variant_code string, "
                "qty decimal(38,20), cost decimal(38,20), cost_actual decimal(38,20), "
                "closing_qty decimal(38,20), week_start date")
RUNS_DDL = "run long, first_week date, last_week date, ledger_loads array<string>, value_loads array<string>"


def write_weekly_closing_stock(inp: Inputs, path: str) -> DataFrame:
    """Bring the snapshot, partitioned by week, up to date, and return its weeks up to as_of's.

    Only weeks from the first one that new or changed entries touch are summed
    and written again, on top of the balances of the week before.  Prices are not
    kept with the weeks, as one corrected later holds for past weeks too.
    """
    s, spark = inp.settings, inp.spark
    last = py_week_start(s.as_of, s.week_start)
    nights = [loads.landed_nights(spark, inp.staging_dir, table) for table in ("item_ledger_entries", "value_entries")]
    runs = spark.read.schema(RUNS_DDL).parquet(f"{path}-runs").collect() if path_exists(spark, f"{path}-runs") else []
    done = max(runs, key=lambda run: run.run, default=None)
    since, opening = _first_stale_week(inp, done, *nights), None
    snapshot = spark.read.schema(SNAPSHOT_DDL)
    if since is None or since <= last:
        if since and since > done.first_week:
            opening = snapshot.parquet(path).where(F.col("week_start") == lit_date(since - dt.timedelta(weeks=1)))
        weeks = _dense(closing_spans(inp, since if opening is not None else None, opening))
        if opening is not None:
            weeks = weeks.where(F.col("week_start") >= lit_date(since))
        # range partitioning by week, then key: each task writes a contiguous run
        # of weeks, so a week is a few files rather than one per task; in order of
        # items, neighbours are alike and take little room, here and when prices are joined
        seen = Observation()
        weeks = weeks.observe(seen, F.min("week_start").alias("first_week"))
        in_order = ("week_start", "company_name", "item_no", "variant_code", "location_code")
        write_partitions(weeks.repartitionByRange(*in_order).sortWithinPartitions(*in_order), path, ["week_start"])
        first = seen.get["first_week"] if opening is None else done.first_week
        done = Row(run=(done.run if done else 0) + 1, first_week=first, last_week=last,
                   ledger_loads=[line.load for line in nights[0].loads()], value_loads=[line.load for line in nights[1].loads()])
        spark.createDataFrame([done], RUNS_DDL).coalesce(1).write.mode("append").parquet(f"{path}-runs")
    held = F.col("week_start").between(lit_date(done.first_week or last), lit_date(last))
    return _priced(inp, snapshot.parquet(path).where(held))


def _first_stale_week(inp: Inputs, done, ledger: Nights, values: Nights) -> dt.date | None:
    """The first week that the last run didn't cover, or that entries landed since then stand in or stood in before."""
    if done is None or done.first_week is None:
        return None
    after = done.last_week + dt.timedelta(weeks=1)
    new_entries, new_values = ledger.read(but=done.ledger_loads), values.read(but=done.value_loads)
    touched = []
    if new_entries is not None:
        touched.append(new_entries.select("company_name", "entry_no"))
    if new_values is not None:  # a value row may have named another entry before
        versions = values.read().join(new_values.select("company_name", "entry_no").distinct(), ["company_name", "entry_no"], "left_semi")
        touched.append(versions.select("company_name", F.col("item_ledger_entry_no").alias("entry_no")))
    if not touched:
        return after
    entries = ledger.read().join(reduce(DataFrame.union, touched).distinct(), ["company_name", "entry_no"], "left_semi")
    first = entries.agg(F.min(week_start(parse_text_date("posting_date"), inp.settings.week_start))).first()[0]
    return min(first or after, after)


def closing_stock_pivot(inp: Inputs) -> DataFrame:
    """The last eight weekly closing balances side by side per stock key.

    Read from the spans of active weeks: week i's closing is that of the
    span holding it, and the weeks with stock are the span lengths of spans
    closing above zero, so no dense key-by-week rows are made.
    """
    s = inp.settings
    this_week = py_week_start(s.as_of, s.week_start)
    zero = F.lit(0).cast(MONEY)
    spans = closing_spans(inp)
    closes = []
    for i in range(8):
        week = lit_date(this_week - dt.timedelta(weeks=i))
        holds = (F.col("week_start") <= week) & (F.col("_upto") >= week)
        closes.append(F.coalesce(F.max(F.when(holds, F.col("closing_qty"))), zero).cast(MONEY).alias(f"close{i}"))
    span_weeks = (F.datediff("_upto", "week_start") / 7 + 1).cast("long")
    out = spans.groupBy(*K).agg(
        *closes, F.coalesce(F.sum(F.when(F.col("closing_qty") > 0, span_weeks)), F.lit(0)).cast("long")
        .alias("weeks_with_stock"))
    mean = sum(F.col(f"close{i}").cast("double") for i in range(8)) / 8
    return out.select(*K, *[f"close{i}" for i in range(8)], mean.alias("mean_close"), "weeks_with_stock")
