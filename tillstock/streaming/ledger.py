"""Streaming upserts and running state over nightly extract files.

Extract files land in a folder per table, one or more per extract date.  Each
stream reads them with a declared schema, a bounded number of files per
micro-batch, and a checkpoint.  Every micro-batch is appended to the nights of its
table, from which the current row of a key follows in whatever order, and
however often, rows arrive.  So one date may come in many files, and late files
count.  A micro-batch replayed after a stop is known by its number and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.functions.dates import parse_text_date
from tillstock.operators.current import current_rows, top_per_group
from tillstock.plans.inputs import K
from tillstock.plans.loads import LOADS, conformed, take_rows
from tillstock.sources.nights import Nights
from tillstock.sources.schemas import ALL_DDL, KEYS
from tillstock.sources.staging import empty_table

DEFAULT_FILES_PER_BATCH = 128


def extract_stream(spark: SparkSession, landing_dir: str, table: str,
                   files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A stream of one table's extract files, oldest first."""
    return (spark.readStream.schema(ALL_DDL[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .queryName(name)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _taken(nights: Nights, epoch_id: int) -> bool:
    return any(str(epoch_id) in line.files for line in nights.loads())


def stream_ledger_upsert(spark: SparkSession, landing_dir: str, warehouse: str,
                         files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Upsert each micro-batch of ledger extracts into the conformed ledger
    exactly as the nightly batch load does; returns the table at the end."""
    spec, nights = LOADS["item_ledger_entries"], Nights(spark, f"{warehouse}/stream/conformed/item_ledger_entries")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not _taken(nights, epoch_id):
            take_rows(batch, [str(epoch_id)], spec, nights)

    _run(extract_stream(spark, landing_dir, "item_ledger_entries", files_per_batch), handle,
         f"{warehouse}/stream/checkpoints/item_ledger_entries", "ledger_upsert")
    return conformed(empty_table(spark, "item_ledger_entries"), spec, nights)


def stream_stock_on_hand(spark: SparkSession, landing_dir: str, warehouse: str,
                         files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Quantity on hand per stock key from the ledger stream; a newer version
    of an entry replaces its earlier contribution and repeats add nothing."""
    state, keys = Nights(spark, f"{warehouse}/stream/state/ledger_entries"), KEYS["item_ledger_entries"]
    columns = ["company_name", "entry_no", "system_row_version", "extracted_at", "location_code",
               "item_no", "variant_code", "quantity"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not _taken(state, epoch_id):
            state.append({"rows": current_rows(batch.select(*columns), keys)}, [str(epoch_id)], {})

    _run(extract_stream(spark, landing_dir, "item_ledger_entries", files_per_batch), handle,
         f"{warehouse}/stream/checkpoints/stock_on_hand", "stock_on_hand")
    rows = state.read()
    entries = current_rows(empty_table(spark, "item_ledger_entries") if rows is None else rows, keys)
    return entries.groupBy(*K).agg(F.sum("quantity").cast("decimal(38,20)").alias("qty_on_hand"))


STORE_DAY = ("company_name", "store_no", "sales_date")


def stream_store_daily_sales(spark: SparkSession, landing_dir: str, warehouse: str,
                             files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Per-store daily sales, brought up to date by every micro-batch of POS lines.

    A micro-batch sums anew the store days of its lines, and those that the lines
    stood on before.  A newer version of a line so replaces its earlier
    contribution, also where it moves to another day.
    """
    lines, daily = (Nights(spark, f"{warehouse}/stream/{name}") for name in ("state/pos_lines", "store_daily_sales"))
    keys = KEYS["pos_sales_entries"]
    columns = [*keys, "system_row_version", "extracted_at", "quantity", "net_amount", "date"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not _taken(lines, epoch_id):
            new = current_rows(batch.select(*columns), keys)
            lines.append({"rows": new.withColumn("sales_date", parse_text_date("date")).withColumn("epoch", F.lit(epoch_id))}, [str(epoch_id)], {})
        if not _taken(daily, epoch_id):
            daily.append({"rows": _changed_days(lines.read(), epoch_id, keys)}, [str(epoch_id)], {})

    _run(extract_stream(spark, landing_dir, "pos_sales_entries", files_per_batch), handle,
         f"{warehouse}/stream/checkpoints/store_daily_sales", "store_daily_sales")
    return read_store_daily_sales(spark, warehouse)


def _changed_days(lines: DataFrame, epoch: int, keys: list[str]) -> DataFrame:
    """The new sums of all store days that the lines of ``epoch`` stand on or stood on before."""
    def among(rows: DataFrame, few: DataFrame, on: tuple[str, ...]) -> DataFrame:
        few = few.select(*(F.col(c).alias(f"_{c}") for c in on)).distinct()
        return rows.join(few, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on], "left_semi")

    days = among(lines, lines.where(F.col("epoch") == epoch), tuple(keys)).select(*STORE_DAY).distinct().checkpoint()
    # Whether a line still stands on one of these days depends on all its versions.
    current = current_rows(among(lines, among(lines, days, STORE_DAY), tuple(keys)), keys)
    sums = among(current, days, STORE_DAY).unionByName(days, allowMissingColumns=True).groupBy(*STORE_DAY).agg(
        (-F.sum("quantity")).cast("decimal(38,20)").alias("qty_sold"),
        (-F.sum("net_amount")).cast("decimal(38,20)").alias("net_amount"),
        F.countDistinct("pos_terminal_no", "transaction_no").alias("transactions"))
    return sums.withColumn("epoch", F.lit(epoch))


def read_store_daily_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """The daily sales table as the last finished micro-batch left it; days that lost all their lines are gone."""
    rows = Nights(spark, f"{warehouse}/stream/store_daily_sales").read()
    if rows is None:
        return spark.createDataFrame([], "company_name string, store_no string, sales_date date, qty_sold decimal(38,20),"
                                         " net_amount decimal(38,20), transactions long")
    return top_per_group(rows, STORE_DAY, [F.col("epoch").desc()]).where("transactions > 0").drop("epoch")
