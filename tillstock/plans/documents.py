"""Stock measures from order, reservation, lot and credit-memo documents.

Header and line documents meet on company, document type and number; each
measure is filtered on the header's status and reduced to the stock key
before it joins anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.functions.dates import lit_date, parse_text_date
from tillstock.functions.numbers import MONEY, times
from tillstock.operators.exclusion import not_in
from tillstock.plans import stock
from tillstock.plans.inputs import K, Inputs

ORDER, RETURN_ORDER = "Order", "Return Order"
ITEM_LINE = "Item"
OPEN_PURCHASE_STATUSES = ("New", "Part. receipt", "Sent")


def _released(status: str = "status") -> Column:
    """Some extracts carry the status in lower case."""
    return F.lower(status) == "released"


def _header_lines(inp: Inputs, header: str, line: str) -> DataFrame:
    h = inp.current(header).select(
        "company_name", "document_type", F.col("no").alias("document_no"),
        F.col("status").alias("_status"), F.col("location_code").alias("_header_location"),
        *([F.col("lsc_retail_status")] if header == "purchase_headers" else []))
    return h.join(inp.current(line), ["company_name", "document_type", "document_no"])


def open_sales_orders(inp: Inputs) -> DataFrame:
    """Outstanding quantity of item lines on released sales orders, less
    return orders, at the header's location.  Keys whose unsigned
    outstanding sum is zero are left out."""
    j = _header_lines(inp, "sales_headers", "sales_lines").filter(
        (F.col("type") == ITEM_LINE) & _released("_status")
        & F.col("document_type").isin(ORDER, RETURN_ORDER))
    signed = F.when(F.col("document_type") == RETURN_ORDER, -F.col("outstanding_quantity")) \
        .otherwise(F.col("outstanding_quantity"))
    return (j.groupBy("company_name", F.col("_header_location").alias("location_code"),
                      F.col("no").alias("item_no"), "variant_code")
            .agg(F.sum(signed).cast(MONEY).alias("qty"), F.sum("outstanding_quantity").alias("_unsigned"))
            .filter(F.col("_unsigned") != 0).drop("_unsigned"))


def purchase_returns(inp: Inputs) -> DataFrame:
    """Quantity on released purchase return orders per stock key."""
    j = _header_lines(inp, "purchase_headers", "purchase_lines").filter(
        (F.col("document_type") == RETURN_ORDER) & _released("_status"))
    return (j.groupBy("company_name", "location_code", F.col("no").alias("item_no"), "variant_code")
            .agg(F.sum("quantity").cast(MONEY).alias("qty")).filter(F.col("qty") != 0))


def open_purchase_orders(inp: Inputs) -> DataFrame:
    """Outstanding quantity, cost and retail value on open released purchase orders."""
    j = _header_lines(inp, "purchase_headers", "purchase_lines").filter(
        (F.col("document_type") == ORDER) & _released("_status")
        & F.col("lsc_retail_status").isin(*OPEN_PURCHASE_STATUSES) & (F.col("outstanding_quantity") > 0))
    return (j.groupBy("company_name", "location_code", F.col("no").alias("item_no"), "variant_code")
            .agg(F.sum("outstanding_quantity").cast(MONEY).alias("qty"),
                 F.sum(times("unit_cost_lcy", "outstanding_quantity")).cast(MONEY).alias("cost"),
                 F.sum(times("unit_price_lcy", "outstanding_quantity")).cast(MONEY).alias("retail")))


def reserved_stock(inp: Inputs, within_company: bool = False) -> DataFrame:
    """Reserved quantity (negative entries) not tied to a released transfer
    or sales document, as a positive number per stock key.

    A reservation without a source is not known to be free, so it counts only
    while no document is released.  Document numbers are held against those of
    all companies, or with ``within_company`` of the reservation's own.
    """
    within = ("company_name",) if within_company else ()
    free = inp.current("reservation_entries").filter(F.col("positive") == "False")
    for headers in ("transfer_headers", "sales_headers"):
        free = not_in(free, "source_id", inp.current(headers).filter(_released()).select(*within, "no"), within)
    return (free.groupBy(*K).agg(F.sum("quantity").alias("_sum"))
            .filter(F.col("_sum") != 0)
            .select(*K, F.abs("_sum").cast(MONEY).alias("qty")))


def quality_hold(inp: Inputs) -> DataFrame:
    """Quantity of lots held for quality checks, at each lot's last location."""
    lots = inp.current("lot_information").filter(F.col("qc_required") == "True")
    return (lots.groupBy("company_name", F.col("last_location_code").alias("location_code"), "item_no",
                         "variant_code")
            .agg(F.sum("quantity").cast(MONEY).alias("qty")))


def fact_credit_memo(inp: Inputs, stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Credit memo lines with store and location keys; headers without lines kept.

    The store is the line's, or else the header's.
    A line location of '' falls back to the store's default location; a NULL
    location stays NULL.
    """
    h = inp.current("credit_memo_headers").select(
        "company_name", F.col("no").alias("document_no"), F.col("store_no").alias("header_store_no"),
        F.col("location_code").alias("header_location_code"),
        parse_text_date("posting_date").alias("header_posting_date"), parse_text_date("due_date").alias("due_date"),
        "document_type", "sell_to_customer_no", "reason_code", F.col("system_modified_at").alias("header_modified_at"))
    lines = inp.current("credit_memo_lines").select(
        "company_name", "document_no", "line_no", "type", F.col("no").alias("item_no"), "variant_code",
        F.col("location_code").alias("line_location_code"), "quantity", "unit_price", "amount",
        parse_text_date("posting_date").alias("posting_date"), F.col("store_no").alias("line_store_no"))
    st = stores.filter(F.col("store_skey") != -9).select(
        "company_name", "store_no", "store_skey", F.col("location_code").alias("_store_location"))
    j = h.join(lines, ["company_name", "document_no"], "left")
    j = j.withColumn("store_no", F.coalesce("line_store_no", "header_store_no")).join(st, ["company_name", "store_no"], "left")
    loc = F.when(F.col("line_location_code") == "", F.col("_store_location")).otherwise(F.col("line_location_code"))
    j = j.withColumn("location_code", loc)
    lk = (locations.filter(F.col("location_skey") != -9)
          .groupBy("company_name", "location_code").agg(F.min("location_skey").alias("location_skey")))
    j = j.join(lk, ["company_name", "location_code"], "left")
    return j.select(
        F.coalesce("store_skey", F.lit(-9)).cast("long").alias("store_skey"),
        F.coalesce("location_skey", F.lit(-9)).cast("long").alias("location_skey"),
        "company_name", "document_no", "line_no", "store_no", "location_code", "item_no", "variant_code",
        "type", F.col("quantity").cast(MONEY).alias("quantity"), F.col("amount").cast(MONEY).alias("amount"),
        F.coalesce("posting_date", "header_posting_date").alias("posting_date"), "sell_to_customer_no",
        "document_type", F.col("unit_price").cast(MONEY).alias("unit_price"), "due_date",
        F.date_format(F.coalesce("posting_date", "header_posting_date"), "yyyyMMdd").alias("posting_date_id"),
        "reason_code", "header_location_code", "line_location_code", "header_modified_at")


def net_sales_56_days(inp: Inputs, credit_memos: DataFrame, days: int = 56) -> DataFrame:
    """POS units sold minus credit-memo returns over the last ``days`` days.

    POS lines count from as_of - (days - 1) on and are credited to every
    location bridged to their store; credit memo item lines count when their
    quantity is not zero and their location is not blank.
    """
    start = inp.settings.as_of - dt.timedelta(days=days - 1)
    bridge = inp.current("store_locations").select("company_name", "store_no", "location_code")
    pos = (inp.pos.filter(parse_text_date("date") >= lit_date(start))
           .join(bridge, ["company_name", "store_no"], "left")
           .select(*K, (-F.col("quantity")).alias("q")))
    cm = (credit_memos.filter((F.col("location_code") != "") & (F.col("type") == ITEM_LINE)
                              & (F.col("quantity") != 0) & (F.col("posting_date") >= lit_date(start)))
          .select(*K, (-F.col("quantity")).alias("q")))
    return pos.unionByName(cm).groupBy(*K).agg(F.sum("q").cast(MONEY).alias("qty_sold_56d"))


def sales_order_allocation(inp: Inputs) -> DataFrame:
    """Stock on hand dealt to released sales order lines, oldest order first.

    ``allocated`` is what a line gets of the stock at its location, and
    ``backordered`` what it still lacks.  Orders without a readable date come last.
    """
    headers = inp.current("sales_headers").filter((F.col("document_type") == "Order") & (F.col("status") == "Released")).select(
        "company_name", F.col("no").alias("document_no"), "location_code", parse_text_date("order_date").alias("_day"))
    lines = inp.current("sales_lines").filter(
        (F.col("document_type") == "Order") & (F.col("type") == "Item") & (F.col("outstanding_quantity") > 0)).select(
        "company_name", "document_no", "line_no", F.col("no").alias("item_no"), "variant_code", "outstanding_quantity")
    demand = stock.running_sum(
        lines.join(headers, ["company_name", "document_no"]), K, [F.col("_day").asc_nulls_last(), F.col("document_no"), F.col("line_no")],
        "outstanding_quantity", F.trunc("_day", "month"), "_demand")
    on_hand = stock.stock_on_hand(inp).select(*K, "qty_on_hand")
    left = F.coalesce("qty_on_hand", F.lit(0)) - (F.col("_demand") - F.col("outstanding_quantity"))
    allocated = F.greatest(F.lit(0), F.least("outstanding_quantity", left)).cast(MONEY)
    return demand.join(on_hand, list(K), "left").select(
        "company_name", "document_no", "line_no", "location_code", "item_no", "variant_code", "outstanding_quantity",
        allocated.alias("allocated"), (F.col("outstanding_quantity") - allocated).cast(MONEY).alias("backordered"))
