"""Staging-to-conformed loads (load_*), declared as merge specs.

Each load reads the extract files that landed since the last one, with the
declared schema, keeps one row per key of each night, and appends them to the
nights it holds (see ``tillstock.sources.nights``).  What the table holds follows
from the nights by the rules of ``tillstock.operators.merge``, in one pass.  So it
does not matter in what order nights land, or in how many parts: a late row
costs what it costs to append it.  Surrogate keys are given when a member first
lands, and kept beside the nights.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.functions.dates import parse_text_date
from tillstock.functions.text import decode_spaces
from tillstock.operators.keys import assign_surrogate_keys
from tillstock.operators.merge import MergeSpec, action_counts, batch_of, merge, newest_of_batch
from tillstock.session import work_root
from tillstock.sources.nights import Nights, new_rows
from tillstock.sources.schemas import columns as staging_columns
from tillstock.sources.staging import read_staging, staging_path
from tillstock.sources.tables import path_size


def _cols(table: str, drop=("extracted_at",)) -> tuple[str, ...]:
    return tuple(c for c in staging_columns(table) if c not in drop)


def _decode_item_tracking(df: DataFrame) -> DataFrame:
    return df.withColumn("item_tracking", decode_spaces("item_tracking"))


def _pos_month(df: DataFrame) -> DataFrame:
    return df.withColumn("sales_month", F.date_format(parse_text_date("date"), "yyyy-MM"))


@dataclass(frozen=True)
class LoadSpec:
    table: str
    merge: MergeSpec
    partition: object | None = None  # function adding partition columns before the write
    partition_by: tuple[str, ...] = ()


LOADS: dict[str, LoadSpec] = {
    "locations": LoadSpec("locations", MergeSpec(
        keys=("company_name", "code"), mode="if_newer", columns=_cols("locations"),
        surrogate_key="location_skey")),
    "stores": LoadSpec("stores", MergeSpec(
        keys=("company_name", "no"), mode="if_watched_changed", columns=_cols("stores"),
        strict_compare=("system_row_version", "system_modified_at"),
        compare=("name", "address", "city", "store_manager_id", "store_manager_name",
                 "phone_no", "store_type"),
        surrogate_key="store_skey")),
    "store_locations": LoadSpec("store_locations", MergeSpec(
        keys=("company_name", "store_no", "location_code"), mode="if_watched_changed",
        columns=_cols("store_locations"),
        strict_compare=("system_row_version", "store_name", "location_name"),
        compare=("sales_location", "system_modified_at"))),
    "item_cards": LoadSpec("item_cards", MergeSpec(
        keys=("company_name", "no"), mode="if_newer", columns=_cols("item_cards"),
        surrogate_key="item_skey")),
    "item_variants": LoadSpec("item_variants", MergeSpec(
        keys=("company_name", "item_no", "variant"), mode="if_changed",
        columns=_cols("item_variants"), surrogate_key="item_variant_skey", collapse_null_keys=False)),
    "sales_prices": LoadSpec("sales_prices", MergeSpec(
        keys=("company_name", "item_no", "sales_type", "sales_code", "starting_date",
              "currency_code", "variant_code", "unit_of_measure_code", "minimum_quantity"),
        mode="overwrite", columns=_cols("sales_prices"), collapse_null_keys=False)),
    "item_ledger_entries": LoadSpec("item_ledger_entries", MergeSpec(
        keys=("company_name", "entry_no"), mode="overwrite",
        columns=_cols("item_ledger_entries"), transform=_decode_item_tracking)),
    "value_entries": LoadSpec("value_entries", MergeSpec(
        keys=("company_name", "entry_no"), mode="overwrite", columns=_cols("value_entries"))),
    "pos_sales_entries": LoadSpec("pos_sales_entries", MergeSpec(
        keys=("company_name", "store_no", "pos_terminal_no", "transaction_no", "line_no"),
        mode="if_newer", columns=_cols("pos_sales_entries")),
        partition=_pos_month, partition_by=("sales_month",)),
    "pos_entry_status": LoadSpec("pos_entry_status", MergeSpec(
        keys=("company_name", "store_no", "pos_terminal_no", "transaction_no", "line_no"),
        mode="if_changed", columns=_cols("pos_entry_status"),
        compare=("system_row_version", "status", "item_no", "variant_code", "quantity",
                 "system_modified_at"))),
    "transfer_headers": LoadSpec("transfer_headers", MergeSpec(
        keys=("company_name", "no"), mode="overwrite", columns=_cols("transfer_headers"))),
    "transfer_lines": LoadSpec("transfer_lines", MergeSpec(
        keys=("company_name", "document_no", "line_no"), mode="if_newer",
        columns=_cols("transfer_lines"))),
}

# The order a full silver run follows: dimensions first, then prices and facts.
LOAD_ORDER: tuple[str, ...] = (
    "locations", "stores", "store_locations", "item_cards", "item_variants", "sales_prices",
    "item_ledger_entries", "value_entries", "pos_sales_entries", "pos_entry_status",
    "transfer_headers", "transfer_lines",
)


BATCH_COUNTS = "extract_date date, staging_rows long, inserted long, updated long, ignored long, unchanged long"


def _code_fingerprint() -> str:
    """Digest of the code that decides what a conformed table holds, so a
    warehouse written by other load logic is never resumed."""
    from pathlib import Path
    here = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for rel in ("operators/merge.py", "operators/keys.py", "operators/current.py", "plans/loads.py",
                "sources/schemas.py", "sources/nights.py", "functions/text.py", "functions/dates.py"):
        digest.update((here / rel).read_bytes())
    return digest.hexdigest()[:8]


CODE_FINGERPRINT = _code_fingerprint()


def warehouse_for(spark: SparkSession, staging_dir: str) -> str:
    """Default warehouse folder for one landing folder, under the work root."""
    tag = hashlib.sha1(staging_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tillstock/{tag}-{CODE_FINGERPRINT}"


def conformed_root(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/conformed/{table}"


def output_columns(spec: LoadSpec) -> list[str]:
    key = [spec.merge.surrogate_key] if spec.merge.surrogate_key else []
    return key + list(spec.merge.columns)


def take_extracts(extracts: DataFrame, spec: LoadSpec, nights: Nights) -> None:
    """Append what landed in files that no load has taken yet."""
    rows, files = new_rows(extracts, nights)
    if files:
        take_rows(rows, files, spec, nights)


def take_rows(rows: DataFrame, files: list[str], spec: LoadSpec, nights: Nights) -> None:
    """Append ``rows``, which came from ``files``, one for each key and night."""
    day, last_key = batch_of(spec.merge.landed), nights.last_key()
    dates = {r.day: r.n for r in rows.groupBy(day.alias("day")).agg(F.count("*").alias("n")).collect()}
    tables = {}
    if dates:
        rows = rows.select(*dict.fromkeys((*spec.merge.columns, spec.merge.landed)))
        matched, loose = (part.drop("_batch") for part in newest_of_batch(rows, spec.merge))
        if spec.merge.surrogate_key:
            matched, loose, tables["members"], last_key = _number(matched, loose, spec.merge, nights.read("members"), last_key)
        landed = matched.unionByName(loose)
        tables["rows"] = _dealt(landed, spec)
    nights.append(tables, files, dates, spec.partition_by, last_key)


def _dealt(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """Rows in few files for each partition.  Without partitions they are written as the collapse by key left them."""
    return spec.partition(rows).hint("rebalance", *spec.partition_by) if spec.partition else rows


def _number(matched: DataFrame, loose: DataFrame, merge_spec: MergeSpec, members: DataFrame | None,
            last_key: int) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Surrogate keys for members never seen before, and for each row that no key can match."""
    keys, skey = list(merge_spec.keys), merge_spec.surrogate_key
    new = matched.select(*keys).distinct()
    if members is not None:
        new = new.join(members, keys, "left_anti")
    unknown = new.unionByName(loose, allowMissingColumns=True).checkpoint()  # ranked and counted
    numbered = assign_surrogate_keys(unknown, skey, [F.col(c).asc_nulls_first() for c in loose.columns], keys, start=last_key)
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    return (matched.withColumn(skey, F.lit(None).cast("long")), numbered.where(~known).select(*loose.columns, skey),
            numbered.where(known).select(*keys, skey), last_key + unknown.count())


def conformed(extracts: DataFrame, spec: LoadSpec, nights: Nights) -> DataFrame:
    """The table that the nights add up to."""
    rows, skey = nights.read(), spec.merge.surrogate_key
    if rows is None:
        return extracts.sparkSession.createDataFrame([], extracts.schema).select(
            *([F.lit(None).cast("long").alias(skey)] if skey else []), *spec.merge.columns)
    if not skey:
        return merge(None, rows, spec.merge, counted=False).table
    keys = list(spec.merge.keys)
    carried = replace(spec.merge, surrogate_key=None, columns=(*spec.merge.columns, skey), compare=_compared(spec.merge))
    table = merge(None, rows, carried, counted=False).table.withColumnRenamed(skey, "_own")
    return table.join(nights.read("members"), keys, "left").select(
        F.coalesce("_own", skey).alias(skey), *spec.merge.columns)


def _compared(merge_spec: MergeSpec) -> tuple[str, ...]:
    return merge_spec.compare or tuple(c for c in merge_spec.columns if c not in merge_spec.keys)


def _deciding(merge_spec: MergeSpec) -> MergeSpec:
    """The same merge of only those columns that decide what becomes of a row."""
    bare = replace(merge_spec, surrogate_key=None)
    if merge_spec.mode in ("overwrite", "if_newer"):
        return replace(bare, columns=tuple(dict.fromkeys((*merge_spec.keys, merge_spec.version))), transform=None, loaded_columns=None)
    if merge_spec.transform or merge_spec.loaded_columns:
        return bare
    compare = _compared(merge_spec) if merge_spec.mode == "if_changed" else merge_spec.compare
    needed = (*merge_spec.keys, merge_spec.version, *compare, *merge_spec.strict_compare)
    return replace(bare, columns=tuple(dict.fromkeys(needed)), compare=compare)


def batch_counts(spec: LoadSpec, nights: Nights) -> DataFrame | None:
    """What became of each extract date's rows: BATCH_COUNTS, as if every date had landed whole and in order."""
    rows = nights.read()
    if rows is None:
        return None
    counts = action_counts(merge(None, rows, _deciding(spec.merge)).actions)
    landed = nights.spark.createDataFrame(list(nights.landed().items()), "day date, staging_rows long")
    return landed.join(F.broadcast(counts), F.col("day").eqNullSafe(F.col("extract_date")), "left").select(
        F.col("day").alias("extract_date"), "staging_rows",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted", "updated", "ignored", "unchanged")))


def compact_nights(spec: LoadSpec, nights: Nights) -> None:
    """Gather the nights of many loads in few files, one row for each key and night."""
    matched, loose = (part.drop("_batch") for part in newest_of_batch(nights.read(), spec.merge))
    nights.compact(_dealt(matched.unionByName(loose), spec), spec.partition_by)


def load_change_counts(spark: SparkSession, staging_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows landed, inserted, updated and left unchanged by every load, per target and extract date.

    Rows ignored because they were not newer count as unchanged.
    """
    warehouse = warehouse or warehouse_for(spark, staging_dir)
    parts = []
    for table in LOAD_ORDER:
        run_load(spark, staging_dir, table, warehouse)
        batches = batch_counts(LOADS[table], Nights(spark, conformed_root(warehouse, table)))
        if batches is not None:
            kept = f"{conformed_root(warehouse, table)}/counts/{uuid.uuid4().hex}"
            batches.coalesce(1).write.parquet(kept)
            batches = spark.read.schema(BATCH_COUNTS).parquet(kept)
            parts.append(batches.select(F.lit(table).alias("target"), "extract_date", "staging_rows", "inserted", "updated",
                                        (F.col("ignored") + F.col("unchanged")).alias("unchanged")))
    if not parts:
        return spark.createDataFrame(
            [], "target string, extract_date date, staging_rows long, inserted long, updated long, unchanged long")
    return reduce(DataFrame.unionByName, parts)


# Loads already brought up to date in this application, so that jobs reading
# surrogate keys do not re-check the same landing folder again and again.
_UP_TO_DATE: dict[tuple, DataFrame] = {}


def run_load(spark: SparkSession, staging_dir: str, table: str,
             warehouse: str | None = None, refresh: bool = True) -> DataFrame:
    """Load one staging table of ``staging_dir`` and return its conformed table.

    With ``refresh=False`` a load already run in this application is not
    checked again unless files were added to its extract.
    """
    spec = LOADS[table]
    warehouse = warehouse or warehouse_for(spark, staging_dir)
    memo = (spark.sparkContext.applicationId, staging_dir, table, warehouse,
            path_size(spark, staging_path(staging_dir, table)))
    if not refresh and memo in _UP_TO_DATE:
        return _UP_TO_DATE[memo]
    _UP_TO_DATE[memo] = load_extracts(read_staging(spark, staging_dir, table), spec, conformed_root(warehouse, table))
    return _UP_TO_DATE[memo]


def load_extracts(extracts: DataFrame, spec: LoadSpec, root: str) -> DataFrame:
    """Take what is new in ``extracts`` into the table under ``root``, and return that table."""
    nights = Nights(extracts.sparkSession, root)
    take_extracts(extracts, spec, nights)
    return conformed(extracts, spec, nights)


def run_silver_loads(spark: SparkSession, staging_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run every load in order; stop at the first failure, with its error.

    Returns one row per target: staging rows read (repeats included) and rows
    held by the conformed table after the load.
    """
    warehouse = warehouse or warehouse_for(spark, staging_dir)
    rows = []
    for table in LOAD_ORDER:
        try:
            held = run_load(spark, staging_dir, table, warehouse).count()
            staged = sum(Nights(spark, conformed_root(warehouse, table)).landed().values())
        except Exception as exc:
            raise RuntimeError(f"load of {table} failed: {exc}") from exc
        rows.append((table, int(staged), int(held)))
    return spark.createDataFrame(rows, "target string, staging_rows long, target_rows long")


def load_table(spark: SparkSession, staging_dir: str, table: str, refresh: bool = True) -> DataFrame:
    """The conformed table after loading every batch of ``staging_dir``."""
    return run_load(spark, staging_dir, table, refresh=refresh)


def landed_rows(spark: SparkSession, staging_dir: str, table: str) -> DataFrame | None:
    """Every key's row of every night, after taking what is new in ``staging_dir``; None if nothing ever landed."""
    rows = landed_nights(spark, staging_dir, table).read()
    return rows if rows is None else rows.select(*staging_columns(table))


def landed_nights(spark: SparkSession, staging_dir: str, table: str) -> Nights:
    """What has landed of one table, new extract files included."""
    run_load(spark, staging_dir, table, refresh=False)
    return Nights(spark, conformed_root(warehouse_for(spark, staging_dir), table))


# Item cards with the version in the key: every version is kept as its own
# row, and a replayed version overwrites itself.
ITEM_HISTORY = LoadSpec("item_cards", MergeSpec(
    keys=("company_name", "no", "system_row_version"), mode="overwrite", columns=_cols("item_cards")))


def item_version_history(spark: SparkSession, staging_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of every item card, flagged current for the highest one."""
    from pyspark.sql import Window
    warehouse = warehouse or warehouse_for(spark, staging_dir)
    versions = load_extracts(read_staging(spark, staging_dir, "item_cards"), ITEM_HISTORY, f"{warehouse.rstrip('/')}/history/item_cards")
    top = F.max("system_row_version").over(Window.partitionBy("company_name", "no"))
    return versions.withColumn("is_current", F.col("system_row_version") == top)


# Loads of the order, reservation, lot, credit-memo and company documents.
DOCUMENT_LOADS: dict[str, LoadSpec] = {
    "sales_headers": LoadSpec("sales_headers", MergeSpec(
        keys=("company_name", "system_row_version", "document_type", "no"), mode="overwrite",
        columns=_cols("sales_headers"))),
    "sales_lines": LoadSpec("sales_lines", MergeSpec(
        keys=("company_name", "document_type", "document_no", "line_no"), mode="if_newer",
        columns=_cols("sales_lines"))),
    "purchase_headers": LoadSpec("purchase_headers", MergeSpec(
        keys=("company_name", "document_type", "no"), mode="if_newer", columns=_cols("purchase_headers"))),
    "purchase_lines": LoadSpec("purchase_lines", MergeSpec(
        keys=("company_name", "document_type", "document_no", "line_no"), mode="if_newer",
        columns=_cols("purchase_lines"))),
    "credit_memo_headers": LoadSpec("credit_memo_headers", MergeSpec(
        keys=("company_name", "no"), mode="overwrite", columns=_cols("credit_memo_headers"),
        loaded_columns=tuple(c for c in _cols("credit_memo_headers")
                             if c not in ("gross_profit", "inv_discount_amount")))),
    "credit_memo_lines": LoadSpec("credit_memo_lines", MergeSpec(
        keys=("company_name", "document_no", "line_no"), mode="if_changed", columns=_cols("credit_memo_lines"))),
    "reservation_entries": LoadSpec("reservation_entries", MergeSpec(
        keys=("company_name", "entry_no", "positive"), mode="overwrite", columns=_cols("reservation_entries"))),
    "lot_information": LoadSpec("lot_information", MergeSpec(
        keys=("company_name", "item_no", "variant_code", "lot_no"), mode="overwrite",
        columns=_cols("lot_information"))),
    "companies": LoadSpec("companies", MergeSpec(
        keys=("name",), mode="if_newer", columns=_cols("companies"), surrogate_key="company_skey")),
}


def load_document(extracts: DataFrame, table: str, warehouse: str) -> DataFrame:
    """Merge document extracts, read from files, into their conformed table under ``warehouse``."""
    return load_extracts(extracts, DOCUMENT_LOADS[table], conformed_root(warehouse, table))
