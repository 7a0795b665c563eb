"""Access to the staging extracts of one landing folder, raw or as current rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.config import DEFAULT, Settings
from tillstock.operators.current import current_rows
from tillstock.session import work_root
from tillstock.sources.documents import PARTS, read_part
from tillstock.sources.schemas import KEYS
from tillstock.sources.staging import empty_table, read_staging, staging_path
from tillstock.sources.tables import path_exists

# The stock key: every stock measure is reported per company, location, item
# and variant.  Its parts are compared exactly, and NULL parts form groups.
K: tuple[str, ...] = ("company_name", "location_code", "item_no", "variant_code")


# Staging extracts that have a conformed table.
CONFORMED = ("locations", "stores", "store_locations", "item_cards", "item_variants", "sales_prices",
             "item_ledger_entries", "value_entries", "pos_sales_entries", "pos_entry_status",
             "transfer_headers", "transfer_lines")


class Inputs:
    """Staging tables of ``staging_dir`` and their current rows."""

    def __init__(self, spark: SparkSession, staging_dir: str, settings: Settings = DEFAULT,
                 documents: dict[str, DataFrame] | None = None, materialize: bool = False,
                 from_conformed: bool = False):
        """``materialize``: write small shared intermediate results (such as
        the per-key stock measures) once to the checkpoint folder, for jobs
        that build long plans on top of them; later steps then analyse and
        run a short plan.

        ``from_conformed``: pick current rows from the landed rows that the
        loads keep (taking new extract files first) instead of from the whole
        staging history.  These hold one row per key and night, so the repeats
        and stale copies of each night are out of the way, and old extracts
        need not be kept.  The result is the same."""
        self.spark = spark
        self.staging_dir = staging_dir
        self.settings = settings
        self.documents = dict(documents or {})
        self.materialize = materialize
        self.from_conformed = from_conformed
        self.costed_ledger: DataFrame | None = None  # see stock.keep_costed_ledger
        self._current: dict[str, DataFrame] = {}
        self._memo: dict[str, DataFrame] = {}

    def memo(self, name: str, build) -> DataFrame:
        """Build a shared intermediate result once per job."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def staging(self, table: str) -> DataFrame:
        """A staging extract, or a document table given to the constructor,
        found in the landing folder, alone or in a combined extract, or else
        empty."""
        if table in self.documents:
            return self.documents[table]
        if table in ("item_ledger_entries", "value_entries", "pos_sales_entries", "pos_entry_status",
                     "transfer_headers", "transfer_lines", "item_cards", "item_variants",
                     "sales_prices", "locations", "stores", "store_locations"):
            return read_staging(self.spark, self.staging_dir, table)
        if path_exists(self.spark, staging_path(self.staging_dir, table)):
            return read_staging(self.spark, self.staging_dir, table)
        if table in PARTS:
            extract = staging_path(self.staging_dir, PARTS[table][0])
            if path_exists(self.spark, extract):
                return read_part(self.spark, extract, table)
        return empty_table(self.spark, table)

    def current(self, table: str) -> DataFrame:
        if table not in self._current:
            rows = None
            if self.from_conformed and table in CONFORMED and table not in self.documents:
                from tillstock.plans.loads import landed_rows
                rows = landed_rows(self.spark, self.staging_dir, table)
            # However often a job picks an entry, it finds it under the same stock key.
            ties = K if table == "item_ledger_entries" else ()
            self._current[table] = current_rows(self.staging(table) if rows is None else rows, KEYS[table], ties=ties)
        return self._current[table]

    @cached_property
    def ledger(self) -> DataFrame:
        return self.current("item_ledger_entries")

    @cached_property
    def values(self) -> DataFrame:
        return self.current("value_entries")

    @cached_property
    def pos(self) -> DataFrame:
        lines = self.current("pos_sales_entries")
        if not self.materialize:
            return lines
        # Several measures of a report read these lines, each with other columns: they are picked once for all.
        work_root(self.spark)
        return lines.select(*KEYS["pos_sales_entries"], "item_no", "variant_code", "quantity", "net_amount", "date").checkpoint()


def join_on_k(left: DataFrame, right: DataFrame, how: str = "left", keys=K) -> DataFrame:
    """Join two per-key tables on the stock key, NULL parts matching NULL."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])
