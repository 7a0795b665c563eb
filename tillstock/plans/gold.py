"""Gold layer: the detailed stock report, the nightly stock snapshot, the
item ledger fact, and a refresh that rebuilds every gold table for one
as-of date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.dates import date_id, parse_text_date
from tillstock.functions.enums import DOCUMENT_TYPE_CODES, ENTRY_TYPE_CODES, encode
from tillstock.functions.numbers import MONEY
from tillstock.functions.text import decode_escapes
from tillstock.plans import dimensions, documents, loads, pricing, reports, sales, snapshots, stock
from tillstock.plans.inputs import K, Inputs
from tillstock.sources.tables import write_partitions

AUDIT_COLUMNS = ("system_modified_at", "extracted_at")


def _names(inp: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    items = inp.current("item_cards").select(
        "company_name", F.col("no").alias("item_no"), F.col("description").alias("item_description"),
        F.col("division_code_description").alias("division"), F.col("item_category_description").alias("category"),
        F.col("retail_product_description").alias("subcategory"))
    variants = inp.current("item_variants").select(
        "company_name", "item_no", F.col("variant").alias("variant_code"),
        F.col("variant_dimension_1").alias("colour"), F.col("variant_dimension_2").alias("size"))
    locations = inp.current("locations").select(
        "company_name", F.col("code").alias("location_code"), F.col("name").alias("location_name"))
    return items, variants, locations


def current_stock_detail(inp: Inputs) -> DataFrame:
    """The stock report with names in place of surrogate keys and each of
    the last eight weeks' closing stock beside its sales."""
    core = reports.current_stock_core(inp)
    closing = snapshots.closing_stock_pivot(inp).select(
        *K, *[f"close{i}" for i in range(8)], "weeks_with_stock")
    items, variants, locations = _names(inp)
    j = (core.join(items, ["company_name", "item_no"], "left")
         .join(variants, ["company_name", "item_no", "variant_code"], "left")
         .join(locations, ["company_name", "location_code"], "left")
         .join(closing, list(K), "left"))
    measures = [c for c in core.columns if c not in K and c not in ("location_skey", "item_skey", "item_variant_skey")
                and not c.startswith("wk") and c not in ("total_8_weeks", "mean_weekly_sales", "weeks_with_sales")]
    weeks = []
    for i in range(8):
        weeks += [F.col(f"wk{i}").alias(f"sales_week_{i}"), F.col(f"close{i}").alias(f"closing_week_{i}")]
    return j.select("company_name", "location_code", "location_name", "division", "category", "subcategory",
                    "item_no", "item_description", "variant_code", "colour", "size", *measures, *weeks,
                    "total_8_weeks", "mean_weekly_sales", "weeks_with_sales", "weeks_with_stock")


def current_stock_snapshot(inp: Inputs) -> DataFrame:
    """The nightly stock snapshot row: location, item, variant, colour and
    size, then the stock report measures, stamped with the as-of date."""
    core = reports.current_stock_core(inp)
    _, variants, _ = _names(inp)
    j = core.join(variants, ["company_name", "item_no", "variant_code"], "left")
    measures = [c for c in core.columns if c not in K and c not in ("location_skey", "item_skey", "item_variant_skey")]
    return j.select("company_name", "location_code", "item_no", "variant_code", "colour", "size", *measures,
                    F.lit(inp.settings.as_of.isoformat()).cast("date").alias("snapshot_date"))


def write_current_stock_snapshot(inp: Inputs, path: str) -> DataFrame:
    """Write tonight's snapshot; a rerun replaces that night only."""
    write_partitions(current_stock_snapshot(inp), path, ["snapshot_date"])
    return inp.spark.read.parquet(path).filter(F.col("snapshot_date") == F.lit(inp.settings.as_of.isoformat()).cast("date"))


def fact_item_ledger(inp: Inputs) -> DataFrame:
    """Item ledger fact: one row per current entry.

    Company, item, variant and location surrogate keys (-9 on a miss), the
    posting date id, entry and document types as text and as codes, all other
    columns of the entry with its dates parsed, and its rolled-up costs.  Goods
    may be valued at another location than they were posted to, so the costs of
    all locations count.
    Columns extracted apart are NULL for an entry that has none.
    """
    companies = loads.load_document(inp.staging("companies"), "companies",
                                    loads.warehouse_for(inp.spark, inp.staging_dir))
    companies = companies.select(F.col("name").alias("company_name"), "company_skey")
    details = inp.current("item_ledger_details").drop("system_row_version", *AUDIT_COLUMNS)
    led = stock.ledger_with_costs(inp, ("company_name", "item_no", "variant_code")).join(details, ["company_name", "entry_no"], "left")
    # Keys are looked up for the few columns they depend on, so that whole entries stay where their number dealt them.
    numbered = F.col("company_name").isNotNull() & F.col("entry_no").isNotNull()
    led = led.where(numbered).join(dimensions.ledger_surrogate_keys(inp), ["company_name", "entry_no"], "left").unionByName(
        dimensions.add_ledger_keys(inp, led.where(~numbered)))
    led = dimensions.lookup_key(led, companies, ["company_name"], "company_skey")
    dates = ("document_date", "last_invoice_date", "warranty_date", "expiration_date")
    rest = [c for c in details.columns if c not in ("company_name", "entry_no")]
    return led.select(
        "company_skey", "item_skey", "item_variant_skey", "location_skey", "company_name", "entry_no", "item_no",
        date_id(parse_text_date("posting_date")).alias("posting_date_id"), "entry_type",
        encode(decode_escapes("entry_type"), ENTRY_TYPE_CODES).alias("entry_type_code"), "document_type",
        encode(decode_escapes("document_type"), DOCUMENT_TYPE_CODES).alias("document_type_code"),
        "source_no", "document_no", "description", "location_code", "variant_code", "quantity", "remaining_quantity",
        "invoiced_quantity", "applies_to_entry", "open", "positive", "item_tracking",
        *[parse_text_date(c).alias(c) if c in dates else c for c in rest],
        F.col("_expected").cast(MONEY).alias("cost_amount_expected"),
        F.col("_actual").cast(MONEY).alias("cost_amount_actual"),
        (F.col("_actual") + F.col("_expected")).cast(MONEY).alias("net_cost"))


def refresh_gold_layer(inp: Inputs, warehouse: str) -> DataFrame:
    """Run every load, rebuild every gold table under ``warehouse`` for the
    as-of date, and report the rows written per table."""
    loads.run_silver_loads(inp.spark, inp.staging_dir, warehouse)
    companies = loads.load_document(inp.staging("companies"), "companies", warehouse)
    stock.keep_costed_ledger(inp)
    builders = {
        "dim_company": lambda: dimensions.dim_company(companies, inp.settings),
        "dim_date": lambda: dimensions.dim_date(dimensions.calendar_for(inp), inp.settings),
        "dim_item": lambda: dimensions.dim_item(inp),
        "dim_item_variant": lambda: dimensions.dim_item_variant(inp),
        "dim_store": lambda: dimensions.dim_store(inp),
        "dim_store_location": lambda: dimensions.dim_store_location(inp),
        "dim_location": lambda: dimensions.dim_location(inp),
        "current_variant_price": lambda: pricing.current_variant_price(inp),
        "current_item_price": lambda: pricing.current_item_price(inp),
        "weekly_item_pricing": lambda: pricing.weekly_item_pricing(inp),
        "fact_item_ledger": lambda: fact_item_ledger(inp),
        "fact_credit_memo": lambda: documents.fact_credit_memo(inp, dimensions.dim_store(inp), dimensions.dim_location(inp)),
        "fact_daily_sales": lambda: sales.fact_daily_sales(inp, dimensions.dim_store(inp)),
        "weekly_closing_stock": lambda: snapshots.weekly_closing_stock(inp),
        "current_stock": lambda: reports.current_stock(inp),
        "current_stock_detail": lambda: current_stock_detail(inp),
        "current_stock_snapshot": lambda: current_stock_snapshot(inp),
    }
    rows = []
    stamp = inp.settings.as_of.isoformat()
    for name, build in builders.items():
        path = f"{warehouse.rstrip('/')}/gold/{name}/as_of={stamp}"
        build().write.mode("overwrite").parquet(path)
        rows.append((name, stamp, inp.spark.read.parquet(path).count()))
    return inp.spark.createDataFrame(rows, "table_name string, as_of string, rows long")
