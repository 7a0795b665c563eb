"""Declared schemas of the staging extracts.

Each staging table is read with its schema stated up front, never inferred.
The declared text sizes are checked by ``conform``.
"""

from __future__ import annotations

import re

# Audit columns every extract carries.
AUDIT = "system_modified_at timestamp_ntz, extracted_at timestamp_ntz"

STAGING_DDL: dict[str, str] = {
    "locations": (
        "company_name string, system_row_version bigint, code string, name string, "
        "use_as_in_transit string, closed string, location_is_a_warehouse string, use_adcs string, "
        + AUDIT),
    "stores": (
        "company_name string, system_row_version bigint, no string, name string, address string, "
        "city string, store_manager_id string, store_manager_name string, phone_no string, "
        "location_code string, store_type string, latitude decimal(38,20), longitude decimal(38,20), "
        "store_closed string, " + AUDIT),
    "store_locations": (
        "company_name string, system_row_version bigint, store_no string, store_name string, "
        "location_code string, location_name string, sales_location string, " + AUDIT),
    "item_cards": (
        "company_name string, system_row_version bigint, no string, description string, "
        "base_unit_of_measure string, unit_price decimal(38,20), unit_cost decimal(38,20), "
        "current_active_price decimal(38,20), retail_product_description string, "
        "division_code_description string, item_category_description string, blocked string, "
        + AUDIT),
    "item_variants": (
        "company_name string, system_row_version bigint, item_no string, variant string, "
        "variant_dimension_1 string, variant_dimension_2 string, barcode string, description string, "
        "blocked string, " + AUDIT),
    "sales_prices": (
        "company_name string, system_row_version bigint, item_no string, sales_type string, "
        "sales_code string, starting_date string, currency_code string, variant_code string, "
        "unit_of_measure_code string, minimum_quantity decimal(38,20), unit_price decimal(38,20), "
        "ending_date string, on_markdown string, " + AUDIT),
    "item_ledger_entries": (
        "company_name string, system_row_version bigint, entry_no bigint, item_no string, "
        "posting_date string, entry_type string, source_no string, document_no string, "
        "description string, location_code string, quantity decimal(38,20), "
        "remaining_quantity decimal(38,20), invoiced_quantity decimal(38,20), applies_to_entry bigint, "
        "open string, positive string, document_type string, variant_code string, "
        "item_tracking string, " + AUDIT),
    "value_entries": (
        "company_name string, system_row_version bigint, entry_no bigint, item_no string, "
        "posting_date string, entry_type string, location_code string, item_ledger_entry_no bigint, "
        "valued_quantity decimal(38,20), item_ledger_entry_quantity decimal(38,20), "
        "invoiced_quantity decimal(38,20), cost_amount_actual decimal(38,20), "
        "cost_posted_to_gl decimal(38,20), cost_amount_actual_acy decimal(38,20), "
        "cost_posted_to_gl_acy decimal(38,20), cost_amount_expected decimal(38,20), "
        "cost_amount_expected_acy decimal(38,20), expected_cost_posted_to_gl decimal(38,20), "
        "exp_cost_posted_to_gl_acy decimal(38,20), variant_code string, " + AUDIT),
    "pos_sales_entries": (
        "company_name string, system_row_version bigint, store_no string, pos_terminal_no string, "
        "transaction_no bigint, line_no bigint, item_no string, variant_code string, "
        "quantity decimal(38,20), price decimal(38,20), net_amount decimal(38,20), date string, "
        "time string, receipt_no string, " + AUDIT),
    "pos_entry_status": (
        "company_name string, system_row_version bigint, store_no string, pos_terminal_no string, "
        "transaction_no bigint, line_no bigint, status string, item_no string, variant_code string, "
        "quantity decimal(38,20), " + AUDIT),
    "transfer_headers": (
        "company_name string, system_row_version bigint, no string, transfer_from_code string, "
        "transfer_to_code string, in_transit_code string, status string, shipment_date string, "
        "receipt_date string, posting_date string, " + AUDIT),
    "transfer_lines": (
        "company_name string, document_no string, line_no bigint, system_row_version bigint, "
        "derived_from_line_no bigint, item_no string, variant_code string, quantity decimal(38,20), "
        "quantity_shipped decimal(38,20), quantity_received decimal(38,20), "
        "outstanding_quantity decimal(38,20), transfer_from_code string, transfer_to_code string, "
        "shipment_date string, " + AUDIT),
}

# Business key of each staging table: a row at a higher version of the same
# key is a later state of the same source record.
KEYS: dict[str, tuple[str, ...]] = {
    "locations": ("company_name", "code"),
    "stores": ("company_name", "no"),
    "store_locations": ("company_name", "store_no", "location_code"),
    "item_cards": ("company_name", "no"),
    "item_variants": ("company_name", "item_no", "variant"),
    "sales_prices": ("company_name", "item_no", "sales_type", "sales_code", "starting_date",
                     "currency_code", "variant_code", "unit_of_measure_code", "minimum_quantity"),
    "item_ledger_entries": ("company_name", "entry_no"),
    "value_entries": ("company_name", "entry_no"),
    "pos_sales_entries": ("company_name", "store_no", "pos_terminal_no", "transaction_no", "line_no"),
    "pos_entry_status": ("company_name", "store_no", "pos_terminal_no", "transaction_no", "line_no"),
    "transfer_headers": ("company_name", "no"),
    "transfer_lines": ("company_name", "document_no", "line_no"),
}

# What the source declares of its columns: text sizes in characters, digits of numbers, and what may never be NULL.
DECLARED: dict[str, str] = {
    "item_ledger_entries": (
        "company_name varchar(30) not null, system_row_version bigint not null, entry_no bigint not null, item_no varchar(20), "
        "posting_date varchar(30), entry_type varchar(50), source_no varchar(20), document_no varchar(20), "
        "description varchar(100), location_code varchar(10), open varchar(10), positive varchar(10), "
        "document_type varchar(50), variant_code varchar(10), item_tracking varchar(50)"),
    "sales_headers": (
        "company_name varchar(30) not null, system_row_version bigint not null, document_type varchar(40) not null, "
        "no varchar(20) not null, sell_to_customer_no varchar(20), location_code varchar(10), external_document_no varchar(35), "
        "order_date varchar(30), shipment_date varchar(30), status varchar(40), quantity decimal(20,5), "
        "outstanding_quantity decimal(20,5)"),
}

STAGING_TABLES: tuple[str, ...] = tuple(STAGING_DDL)


def columns(table: str) -> list[str]:
    """Column names of a staging or document table, in declared order."""
    parts = re.split(r",\s*(?![^()]*\))", {**STAGING_DDL, **DOCUMENT_DDL}[table])
    return [part.strip().split(" ")[0] for part in parts]

# Documents the stock report reads besides the extracts above: sales and
# purchase orders, reservations, lots, credit memos and companies.  A landing
# folder may hold them under these names.
DOCUMENT_DDL: dict[str, str] = {
    # the columns of a ledger entry that are extracted apart from the rest
    "item_ledger_details": (
        "company_name string, system_row_version bigint, entry_no bigint, global_dimension_1_code string, "
        "global_dimension_2_code string, shpt_method_code string, source_type string, drop_shipment string, "
        "transaction_type string, transport_method string, country_region_code string, entry_exit_point string, "
        "document_date string, external_document_no string, area string, transaction_specification string, "
        "no_series string, document_line_no bigint, order_type string, order_no string, order_line_no bigint, "
        "dimension_set_id bigint, assemble_to_order string, job_no string, job_task_no string, job_purchase string, "
        "qty_per_unit_of_measure decimal(38,20), unit_of_measure_code string, derived_from_blanket_order string, "
        "cross_reference_no string, originally_ordered_no string, originally_ordered_var_code string, "
        "out_of_stock_substitution string, item_category_code string, nonstock string, purchasing_code string, "
        "retail_product_code string, item_reference_no string, completely_invoiced string, last_invoice_date string, "
        "applied_entry_to_adjust string, correction string, shipped_qty_not_returned decimal(38,20), "
        "prod_order_comp_line_no bigint, serial_no string, lot_no string, warranty_date string, "
        "expiration_date string, return_reason_code string, " + AUDIT),
    "companies": ("id string, system_row_version bigint, name string, display_name string, " + AUDIT),
    "sales_headers": (
        "company_name string, system_row_version bigint, document_type string, no string, "
        "status string, location_code string, sell_to_customer_no string, order_date string, " + AUDIT),
    "sales_lines": (
        "company_name string, system_row_version bigint, document_type string, document_no string, "
        "line_no bigint, type string, no string, variant_code string, location_code string, "
        "quantity decimal(38,20), outstanding_quantity decimal(38,20), unit_price decimal(38,20), "
        + AUDIT),
    "purchase_headers": (
        "company_name string, system_row_version bigint, document_type string, no string, "
        "status string, lsc_retail_status string, location_code string, buy_from_vendor_no string, "
        "order_date string, " + AUDIT),
    "purchase_lines": (
        "company_name string, system_row_version bigint, document_type string, document_no string, "
        "line_no bigint, type string, no string, variant_code string, location_code string, "
        "quantity decimal(38,20), outstanding_quantity decimal(38,20), unit_cost_lcy decimal(38,20), "
        "unit_price_lcy decimal(38,20), " + AUDIT),
    "reservation_entries": (
        "company_name string, system_row_version bigint, entry_no bigint, positive string, "
        "item_no string, variant_code string, location_code string, quantity decimal(38,20), "
        "source_type string, source_id string, " + AUDIT),
    "lot_information": (
        "company_name string, system_row_version bigint, item_no string, variant_code string, "
        "lot_no string, qc_required string, last_location_code string, quantity decimal(38,20), "
        + AUDIT),
    "credit_memo_headers": (
        "company_name string, system_row_version bigint, document_type string, no string, store_no string, "
        "location_code string, posting_date string, due_date string, sell_to_customer_no string, reason_code string, "
        "amount decimal(38,20), gross_profit decimal(38,20), inv_discount_amount decimal(38,20), "
        + AUDIT),
    "credit_memo_lines": (
        "company_name string, system_row_version bigint, document_no string, line_no bigint, "
        "type string, no string, variant_code string, location_code string, "
        "quantity decimal(38,20), unit_price decimal(38,20), amount decimal(38,20), posting_date string, "
        "store_no string, " + AUDIT),
}

KEYS.update({
    "item_ledger_details": ("company_name", "entry_no"),
    "companies": ("name",),
    "sales_headers": ("company_name", "document_type", "no"),
    "sales_lines": ("company_name", "document_type", "document_no", "line_no"),
    "purchase_headers": ("company_name", "document_type", "no"),
    "purchase_lines": ("company_name", "document_type", "document_no", "line_no"),
    "reservation_entries": ("company_name", "entry_no", "positive"),
    "lot_information": ("company_name", "item_no", "variant_code", "lot_no"),
    "credit_memo_headers": ("company_name", "no"),
    "credit_memo_lines": ("company_name", "document_no", "line_no"),
})

ALL_DDL: dict[str, str] = {**STAGING_DDL, **DOCUMENT_DDL}
