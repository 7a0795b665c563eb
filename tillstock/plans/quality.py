"""Data-quality checks over the raw extracts: repeats, late and stale
landings, text-date forms, schema conformance, and pointer chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.dates import text_date_form
from tillstock.operators.chains import resolve_chains
from tillstock.operators.conform import conform
from tillstock.plans.inputs import Inputs
from tillstock.sources.schemas import DECLARED, STAGING_TABLES
from tillstock.sources.staging import staging_path
from tillstock.sources.tables import replace_table

LATE_TABLES = ("item_cards", "item_variants", "sales_prices", "item_ledger_entries", "value_entries",
               "pos_sales_entries", "pos_entry_status", "transfer_headers", "transfer_lines")

# Text date columns of the extracts.
TEXT_DATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("item_ledger_entries", "posting_date"), ("value_entries", "posting_date"),
    ("pos_sales_entries", "date"), ("transfer_headers", "shipment_date"),
    ("transfer_headers", "receipt_date"), ("transfer_headers", "posting_date"),
    ("transfer_lines", "shipment_date"), ("sales_prices", "starting_date"),
    ("sales_prices", "ending_date"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_extract_rows(inp: Inputs) -> DataFrame:
    """Rows and distinct rows (NULL equal to NULL) of every staging table."""
    frames = []
    for table in STAGING_TABLES:
        df = inp.staging(table)
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(counted.agg(F.sum("_n").cast("long").alias("rows"),
                                  F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                      .select(F.lit(table).alias("table_name"), "rows", "distinct_rows"))
    return _union_all(frames)


def late_arrival_report(inp: Inputs, lag_days: int | None = None) -> DataFrame:
    """Rows and late rows per staging table and extract date."""
    lag = inp.settings.late_lag_days if lag_days is None else lag_days
    frames = []
    for table in LATE_TABLES:
        df = inp.staging(table)
        late = F.col("extracted_at") > F.col("system_modified_at") + F.make_interval(days=F.lit(lag))
        frames.append(df.groupBy(F.to_date("extracted_at").alias("extract_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"))
            .select(F.lit(table).alias("table_name"), "extract_date", "rows", "late_rows"))
    return _union_all(frames)


def stale_ledger_rows(inp: Inputs) -> DataFrame:
    """Ledger extract rows that landed after a newer version of the entry."""
    keys = ["company_name", "entry_no"]
    raw = inp.staging("item_ledger_entries").select(*keys, "system_row_version", "extracted_at")
    per_landing = raw.groupBy(*keys, "extracted_at").agg(F.max("system_row_version").alias("_v"))
    earlier = Window.partitionBy(*keys).orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = per_landing.withColumn("newest_version", F.max("_v").over(earlier)).drop("_v")
    return (raw.join(newest, keys + ["extracted_at"])
            .filter(F.col("newest_version") > F.col("system_row_version"))
            .select(*keys, "system_row_version", "extracted_at", "newest_version"))


def parse_text_dates(inp: Inputs) -> DataFrame:
    """How many values of each text date column are ISO, day-first, blank, NULL or invalid."""
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, column in TEXT_DATE_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, cols in by_table.items():
        df = inp.staging(table)
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols]))
        long = df.select(pairs.alias("p")).select("p.column_name", text_date_form("p.v").alias("form"))
        frames.append(long.groupBy("column_name", "form").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), "column_name", "form", "rows"))
    return _union_all(frames)


def conform_staging(rows: DataFrame, declared: str, shown: list[str], out_dir: str) -> DataFrame:
    """Write rows that fit the declared schema to ``out_dir/typed`` and the
    violations of the others to ``out_dir/quarantine``; return these."""
    passed, broken = conform(rows, declared, shown)
    replace_table(passed, f"{out_dir}/typed")
    replace_table(broken, f"{out_dir}/quarantine")
    return rows.sparkSession.read.parquet(f"{out_dir}/quarantine")


def conform_sales_header_staging(inp: Inputs, out_dir: str) -> DataFrame:
    """Check every landed sales order header against the declared schema."""
    headers = inp.spark.read.parquet(staging_path(inp.staging_dir, "document_headers")).filter(F.col("source") == "Sales")
    return conform_staging(headers, DECLARED["sales_headers"], ["company_name", "document_type", "no", "extracted_at"], out_dir)


def conform_ledger_staging(inp: Inputs, out_dir: str) -> DataFrame:
    """Check every ledger staging row against the declared schema."""
    return conform_staging(inp.staging("item_ledger_entries"), DECLARED["item_ledger_entries"],
                           ["company_name", "entry_no", "extracted_at"], out_dir)


def ledger_application_root(inp: Inputs) -> DataFrame:
    """Entry each ledger entry's applies-to chain finally reaches, and the hops."""
    out = resolve_chains(inp.ledger, ["company_name"], "entry_no", "applies_to_entry")
    return out.select("company_name", "entry_no", F.col("root").alias("root_entry_no"), "hops")


def transfer_line_derivation_root(inp: Inputs) -> DataFrame:
    """Original line each transfer line was derived from, and the hops."""
    out = resolve_chains(inp.current("transfer_lines"), ["company_name", "document_no"], "line_no",
                         "derived_from_line_no")
    return out.select("company_name", "document_no", "line_no", F.col("root").alias("root_line_no"), "hops")
