"""Runnable jobs: each takes a Spark session and a landing folder of staging
extracts and returns the job's result as a DataFrame.

Jobs that load conformed tables keep them under the session's work root
(``spark.checkpoint.dir``), one warehouse per landing folder, so a rerun
resumes from the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstock.config import DEFAULT, Settings
from tillstock.plans import dimensions, loads, pricing, quality, replenishment, reports, sales, stock, transfers
from tillstock.plans.inputs import Inputs


def _inp(spark: SparkSession, staging_dir: str, settings: Settings) -> Inputs:
    return Inputs(spark, staging_dir, settings)


# ---------------------------------------------------------------- silver loads

def load_change_counts(spark, staging_dir):
    return loads.load_change_counts(spark, staging_dir)


def load_item_ledger(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "item_ledger_entries")


def load_value_entry(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "value_entries")


def load_transfer_header(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "transfer_headers")


def load_transfer_line(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "transfer_lines")


def load_pos_entries(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "pos_sales_entries")


def load_pos_status(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "pos_entry_status")


def load_sales_price(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "sales_prices")


def load_item_card(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "item_cards")


def load_location(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "locations")


def load_item_variant(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "item_variants")


def load_store(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "stores")


def load_store_location(spark, staging_dir):
    return loads.load_table(spark, staging_dir, "store_locations")


def run_silver_loads(spark, staging_dir):
    return loads.run_silver_loads(spark, staging_dir)


# ---------------------------------------------------------------- dimensions

def dim_item(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_item(_inp(spark, staging_dir, settings))


def dim_item_variant(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_item_variant(_inp(spark, staging_dir, settings))


def dim_store(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_store(_inp(spark, staging_dir, settings))


def dim_store_location(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_store_location(_inp(spark, staging_dir, settings))


def dim_location(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_location(_inp(spark, staging_dir, settings))


def ledger_surrogate_keys(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.ledger_surrogate_keys(_inp(spark, staging_dir, settings))


def calendar(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.calendar_for(_inp(spark, staging_dir, settings))


def dim_date(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_date(dimensions.calendar_for(_inp(spark, staging_dir, settings)), settings)


def prior_year_month_end(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.prior_year_month_end(dimensions.calendar_for(_inp(spark, staging_dir, settings)))


# ---------------------------------------------------------------- prices

def current_variant_price(spark, staging_dir, settings: Settings = DEFAULT):
    return pricing.current_variant_price(_inp(spark, staging_dir, settings))


def current_item_price(spark, staging_dir, settings: Settings = DEFAULT):
    return pricing.current_item_price(_inp(spark, staging_dir, settings))


def dedupe_price_starts(spark, staging_dir, settings: Settings = DEFAULT):
    return pricing.dedupe_price_starts(_inp(spark, staging_dir, settings))


def weekly_item_pricing(spark, staging_dir, settings: Settings = DEFAULT):
    path = f"{loads.warehouse_for(spark, staging_dir)}/snapshots/weekly_item_pricing"
    return pricing.write_weekly_item_pricing(_inp(spark, staging_dir, settings), path)


def price_at_sale(spark, staging_dir, settings: Settings = DEFAULT):
    return pricing.price_at_sale(_inp(spark, staging_dir, settings))


# ---------------------------------------------------------------- stock measures

def value_entry_rollup(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.value_entry_rollup(_inp(spark, staging_dir, settings))


def stock_on_hand(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.stock_on_hand(_inp(spark, staging_dir, settings))


def standard_cost_variance(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.standard_cost_variance(_inp(spark, staging_dir, settings))


def stock_value_by_age(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.stock_value_by_age(_inp(spark, staging_dir, settings))


def stockout_days(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.stockout_days(_inp(spark, staging_dir, settings))


def movement_dates(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.movement_dates(_inp(spark, staging_dir, settings))


def received_and_sold(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.received_and_sold(_inp(spark, staging_dir, settings))


def ageing_bands(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.ageing_bands(_inp(spark, staging_dir, settings))


def stock_recency(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.stock_recency(_inp(spark, staging_dir, settings))


def dead_stock(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.dead_stock(_inp(spark, staging_dir, settings))


def negative_stock(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.negative_stock(_inp(spark, staging_dir, settings))


def stock_valuation_by_location(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.stock_valuation_by_location(_inp(spark, staging_dir, settings))


def encode_enums(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.encode_enums(_inp(spark, staging_dir, settings))


def normalize_enum_text(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.normalize_enum_text(_inp(spark, staging_dir, settings))


def monthly_stock_movements(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.monthly_stock_movements(_inp(spark, staging_dir, settings))


def fifo_remaining_check(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.fifo_remaining_check(_inp(spark, staging_dir, settings))


def ledger_cost_reconciliation(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.ledger_cost_reconciliation(_inp(spark, staging_dir, settings))


def transfer_outbound(spark, staging_dir, settings: Settings = DEFAULT):
    return transfers.transfer_outbound(_inp(spark, staging_dir, settings))


def goods_in_transit(spark, staging_dir, settings: Settings = DEFAULT):
    return transfers.goods_in_transit(_inp(spark, staging_dir, settings))


def transfer_unshipped(spark, staging_dir, settings: Settings = DEFAULT):
    return transfers.transfer_unshipped(_inp(spark, staging_dir, settings))


def orphan_transfer_lines(spark, staging_dir, settings: Settings = DEFAULT):
    return transfers.orphan_transfer_lines(_inp(spark, staging_dir, settings))


def inbound_valuation(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.inbound_valuation(_inp(spark, staging_dir, settings))


def has_stock(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.has_stock(_inp(spark, staging_dir, settings))


# ---------------------------------------------------------------- sales

def store_daily_sales(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.store_daily_sales(_inp(spark, staging_dir, settings))


def fact_daily_sales(spark, staging_dir, settings: Settings = DEFAULT):
    inp = _inp(spark, staging_dir, settings)
    return sales.fact_daily_sales(inp, dimensions.dim_store(inp))


def top_selling_items(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.top_selling_items(_inp(spark, staging_dir, settings))


def approx_distinct_items_per_store(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.approx_distinct_items_per_store(_inp(spark, staging_dir, settings))


def approx_basket_quantiles(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.approx_basket_quantiles(_inp(spark, staging_dir, settings))


def approx_top_items(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.approx_top_items(_inp(spark, staging_dir, settings))


def weekly_sales(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.weekly_sales(_inp(spark, staging_dir, settings))


def weekly_sales_pivot(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.weekly_sales_pivot(_inp(spark, staging_dir, settings))


def sales_trend_slope(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.sales_trend_slope(_inp(spark, staging_dir, settings))


def weeks_of_cover(spark, staging_dir, settings: Settings = DEFAULT):
    inp = _inp(spark, staging_dir, settings)
    return sales.weeks_of_cover(inp, stock.stock_on_hand(inp))


def unposted_pos_sales(spark, staging_dir, settings: Settings = DEFAULT):
    inp = _inp(spark, staging_dir, settings)
    return sales.unposted_pos_sales(inp, dimensions.dim_location(inp))


def demand_forecast(spark, staging_dir, settings: Settings = replace(DEFAULT, as_of=dt.date(2024, 5, 26))):
    return replenishment.demand_forecast(_inp(spark, staging_dir, settings))


def replenishment_proposal(spark, staging_dir, settings: Settings = DEFAULT):
    return replenishment.replenishment_proposal(_inp(spark, staging_dir, settings))


# ---------------------------------------------------------------- quality

def duplicate_extract_rows(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.duplicate_extract_rows(_inp(spark, staging_dir, settings))


def late_arrival_report(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.late_arrival_report(_inp(spark, staging_dir, settings))


def stale_ledger_rows(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.stale_ledger_rows(_inp(spark, staging_dir, settings))


def parse_text_dates(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.parse_text_dates(_inp(spark, staging_dir, settings))


def conform_ledger_staging(spark, staging_dir, settings: Settings = DEFAULT):
    out_dir = f"{loads.warehouse_for(spark, staging_dir)}/checks/item_ledger_entries"
    return quality.conform_ledger_staging(_inp(spark, staging_dir, settings), out_dir)


def conform_sales_header_staging(spark, staging_dir, settings: Settings = DEFAULT):
    out_dir = f"{loads.warehouse_for(spark, staging_dir)}/checks/sales_headers"
    return quality.conform_sales_header_staging(_inp(spark, staging_dir, settings), out_dir)


def abc_classification(spark, staging_dir, settings: Settings = DEFAULT):
    return sales.abc_classification(_inp(spark, staging_dir, settings))


def inventory_turnover(spark, staging_dir, settings: Settings = DEFAULT):
    return stock.inventory_turnover(_inp(spark, staging_dir, settings))


def ledger_application_root(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.ledger_application_root(_inp(spark, staging_dir, settings))


def transfer_line_derivation_root(spark, staging_dir, settings: Settings = DEFAULT):
    return quality.transfer_line_derivation_root(_inp(spark, staging_dir, settings))


# ---------------------------------------------------------------- stock report

def stock_key_spine(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.stock_key_spine(Inputs(spark, staging_dir, settings, materialize=True))


def available_to_sell(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.available_to_sell(Inputs(spark, staging_dir, settings, materialize=True))


def active_stock_filter(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.active_stock_filter(Inputs(spark, staging_dir, settings, materialize=True))


def current_stock(spark, staging_dir, settings: Settings = DEFAULT):
    return reports.current_stock(Inputs(spark, staging_dir, settings, materialize=True))


def item_version_history(spark, staging_dir):
    return loads.item_version_history(spark, staging_dir)


# ---------------------------------------------------------------- snapshots

def weekly_closing_stock(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import snapshots
    path = f"{loads.warehouse_for(spark, staging_dir)}/snapshots/weekly_closing_stock"
    return snapshots.write_weekly_closing_stock(_inp(spark, staging_dir, settings), path)


def closing_stock_pivot(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import snapshots
    return snapshots.closing_stock_pivot(_inp(spark, staging_dir, settings))


# ---------------------------------------------------------------- gold layer

def current_stock_detail(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import gold
    return gold.current_stock_detail(Inputs(spark, staging_dir, settings, materialize=True))


def current_stock_snapshot(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import gold
    path = f"{loads.warehouse_for(spark, staging_dir)}/snapshots/current_stock"
    return gold.write_current_stock_snapshot(Inputs(spark, staging_dir, settings, materialize=True), path)


def fact_item_ledger(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import gold
    return gold.fact_item_ledger(_inp(spark, staging_dir, settings))


def refresh_gold_layer(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import gold
    return gold.refresh_gold_layer(Inputs(spark, staging_dir, settings, materialize=True, from_conformed=True),
                                   loads.warehouse_for(spark, staging_dir))


def sell_through_rate(spark, staging_dir, settings: Settings = DEFAULT):
    inp = _inp(spark, staging_dir, settings)
    return sales.sell_through_rate(inp, stock.stock_on_hand(inp))


# ---------------------------------------------------------------- documents
# Document tables are read from the landing folder when present.

def _load_document(spark, staging_dir, table):
    extracts = _inp(spark, staging_dir, DEFAULT).staging(table)
    return loads.load_document(extracts, table, loads.warehouse_for(spark, staging_dir))


def load_sales_header(spark, staging_dir):
    return _load_document(spark, staging_dir, "sales_headers")


def load_sales_line(spark, staging_dir):
    return _load_document(spark, staging_dir, "sales_lines")


def load_purchase_header(spark, staging_dir):
    return _load_document(spark, staging_dir, "purchase_headers")


def load_purchase_line(spark, staging_dir):
    return _load_document(spark, staging_dir, "purchase_lines")


def load_credit_memo_header(spark, staging_dir):
    return _load_document(spark, staging_dir, "credit_memo_headers")


def load_credit_memo_line(spark, staging_dir):
    return _load_document(spark, staging_dir, "credit_memo_lines")


def load_reservation(spark, staging_dir):
    return _load_document(spark, staging_dir, "reservation_entries")


def load_lot_info(spark, staging_dir):
    return _load_document(spark, staging_dir, "lot_information")


def load_company(spark, staging_dir):
    return _load_document(spark, staging_dir, "companies")


def dim_company(spark, staging_dir, settings: Settings = DEFAULT):
    return dimensions.dim_company(load_company(spark, staging_dir), settings)


def open_sales_orders(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.open_sales_orders(_inp(spark, staging_dir, settings))


def sales_order_allocation(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.sales_order_allocation(_inp(spark, staging_dir, settings))


def purchase_returns(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.purchase_returns(_inp(spark, staging_dir, settings))


def open_purchase_orders(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.open_purchase_orders(_inp(spark, staging_dir, settings))


def reserved_stock(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.reserved_stock(_inp(spark, staging_dir, settings))


def quality_hold(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    return documents.quality_hold(_inp(spark, staging_dir, settings))


def fact_credit_memo(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    inp = _inp(spark, staging_dir, settings)
    return documents.fact_credit_memo(inp, dimensions.dim_store(inp), dimensions.dim_location(inp))


def net_sales_56_days(spark, staging_dir, settings: Settings = DEFAULT):
    from tillstock.plans import documents
    inp = _inp(spark, staging_dir, settings)
    return documents.net_sales_56_days(inp, reports._credit_memo_lines(inp))
