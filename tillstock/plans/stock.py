"""Stock measures per stock key K = (company, location, item, variant).

The ledger holds signed quantity movements; their sum is the balance, and
the value entries carry the costs.  Value entries are rolled up per ledger
entry before they meet the ledger, which keeps costs from being counted twice,
and every ledger measure is computed in one pass of conditional aggregates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.config import AGE_BAND_BOUNDS, AGE_BAND_LABELS, Settings
from tillstock.functions.dates import lit_date, parse_text_date, weeks_between
from tillstock.functions.enums import DOCUMENT_TYPE_CODES, ENTRY_TYPE_CODES, encode
from tillstock.functions.numbers import MONEY, times
from tillstock.functions.text import decode_escapes
from tillstock.operators.intervals import join_valid
from tillstock.plans.inputs import K, Inputs, join_on_k
from tillstock.session import work_root

VALUE_SUMS: tuple[str, ...] = (
    "valued_quantity", "item_ledger_entry_quantity", "invoiced_quantity", "cost_amount_actual",
    "cost_posted_to_gl", "cost_amount_actual_acy", "cost_posted_to_gl_acy",
    "cost_amount_expected", "cost_amount_expected_acy", "expected_cost_posted_to_gl",
    "exp_cost_posted_to_gl_acy",
)

# Ledger entry types and document types as they appear in the extracts.
PURCHASE, SALE, TRANSFER = "Purchase", "Sale", "Transfer"
POSITIVE_ADJUSTMENT = "Positive_x0020_Adjmt_x002E_"
BLANK_DOC = " "
ESCAPED_BLANK_DOC = "_x0020_"
SALES_SHIPMENT = "Sales_x0020_Shipment"
TRANSFER_RECEIPT = "Transfer_x0020_Receipt"
TRANSFER_SHIPMENT = "Transfer_x0020_Shipment"


def value_entry_rollup(inp: Inputs) -> DataFrame:
    """Value entry quantities and costs summed per stock key and ledger entry."""
    keys = list(K) + ["item_ledger_entry_no"]
    aggs = [F.sum(c).cast(MONEY).alias(c) for c in VALUE_SUMS]
    aggs.append(F.sum("cost_amount_expected").cast(MONEY).alias("expected_cost"))
    return inp.values.groupBy(*keys).agg(*aggs)


def entry_costs(inp: Inputs) -> DataFrame:
    """Actual and expected cost of each ledger entry: company_name, entry_no, _actual and _expected.

    An entry's value rows may name another location, item or variant than the
    entry does; all of them count.
    """
    return inp.values.where("item_ledger_entry_no IS NOT NULL").groupBy(
        "company_name", F.col("item_ledger_entry_no").alias("entry_no")).agg(
        F.count("*").alias("_rows"), F.sum("cost_amount_actual").alias("_actual"), F.sum("cost_amount_expected").alias("_expected"))


def standard_cost_variance(inp: Inputs) -> DataFrame:
    """What each dated ledger entry cost beside the item's unit cost valid on its posting date.

    The valid item card is the newest version among those made by the end of
    that day.  Entries posted before the first one have no standard cost, and
    entries without value rows no actual cost; their variance is NULL.
    """
    cards = inp.staging("item_cards").select(
        "company_name", F.col("no").alias("item_no"), F.col("system_row_version").alias("card_version"),
        F.col("extracted_at").alias("card_landed"), F.to_date("system_modified_at").alias("card_since"), "unit_cost")
    entries = inp.ledger.select("company_name", "entry_no", "item_no", parse_text_date("posting_date").alias("posting_date"),
                                "quantity").where("posting_date IS NOT NULL")
    entries = entries.join(entry_costs(inp), ["company_name", "entry_no"], "left")
    entries = join_valid(entries, cards, ["company_name", "item_no"], "posting_date", "card_since", ["card_version", "card_landed"])
    nothing = F.lit(0).cast(MONEY)
    valued = F.col("_rows").isNotNull()
    actual = F.when(valued, F.coalesce("_actual", nothing) + F.coalesce("_expected", nothing))
    standard, actual = (F.round(cost, 6).cast("decimal(38,6)") for cost in (times("quantity", "unit_cost"), actual))
    return entries.select(
        "company_name", "entry_no", "item_no", "posting_date", "card_version", F.col("quantity").cast(MONEY).alias("quantity"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"), standard.alias("standard_cost"), actual.alias("actual_cost"),
        (actual - standard).cast("decimal(38,6)").alias("variance"))


def _is_receipt(et: Column, dt_: Column) -> Column:
    return (((et == PURCHASE) & (dt_ == BLANK_DOC)) | ((et == TRANSFER) & (dt_ == TRANSFER_RECEIPT))
            | (et == POSITIVE_ADJUSTMENT))


def _is_received(et: Column, dt_: Column) -> Column:
    return ((et == PURCHASE) | ((et == TRANSFER) & (dt_ == TRANSFER_RECEIPT))
            | ((et == POSITIVE_ADJUSTMENT) & (dt_ == BLANK_DOC)))


def ledger_with_costs(inp: Inputs, match: tuple[str, ...] = K) -> DataFrame:
    """Current ledger rows with their rolled-up value entry costs (left join).

    Value entries count where they name the ledger entry and agree with it in
    ``match``, which starts with the company.

    Selecting current ledger rows already hash-partitions the ledger by
    (company, entry number).  Value entries are partitioned the same way
    (by the ledger entry they belong to) before they are rolled up, and the
    join keys on those two columns only, with the stock-key parts checked as
    a residual condition, so the ledger is not shuffled again for the join.
    A NULL key part never matches, so value entries without a ledger entry
    number are left out before they meet in one task.
    """
    if inp.costed_ledger is not None and match == K:
        return inp.costed_ledger
    vals = inp.values.filter(F.col("item_ledger_entry_no").isNotNull()).repartition("company_name", "item_ledger_entry_no")
    roll = vals.groupBy(*match, "item_ledger_entry_no").agg(
        F.sum("cost_amount_actual").alias("_actual"), F.sum("cost_amount_expected").alias("_expected"))
    roll = roll.select(*[F.col(k).alias(f"_v_{k}") for k in match],
                       F.col("item_ledger_entry_no").alias("_v_entry_no"), "_actual", "_expected")
    led = inp.ledger
    on = (led["company_name"] == roll["_v_company_name"]) & (led["entry_no"] == roll["_v_entry_no"])
    for k in match[1:]:
        on = on & F.coalesce(led[k] == roll[f"_v_{k}"], F.lit(False))
    joined = led.join(roll, on, "left")
    return joined.drop(*[f"_v_{k}" for k in match], "_v_entry_no")


def keep_costed_ledger(inp: Inputs) -> None:
    """Write once what balances and measures read of ``ledger_with_costs``, for runs that work out several of them.

    Each would else shuffle the whole ledger and all value entries again.
    """
    path = f"{work_root(inp.spark)}/costed-ledger-{uuid.uuid4().hex}"
    ledger_with_costs(inp).select(*K, "entry_type", "document_type", "posting_date", "quantity", "remaining_quantity",
                                  "_actual", "_expected").write.parquet(path)
    inp.costed_ledger = inp.spark.read.parquet(path)


def ledger_measures(ledger: DataFrame, with_costs: bool = True) -> DataFrame:
    """One pass over ledger rows: balances, costs, movement dates, received and sold."""
    et, doc = F.col("entry_type"), F.col("document_type")
    ledger = ledger.withColumn("_posted", parse_text_date("posting_date"))
    d = F.col("_posted")
    q = F.col("quantity")
    aggs = [
        F.sum(q).cast(MONEY).alias("qty_on_hand"),
        F.sum("remaining_quantity").cast(MONEY).alias("qty_remaining"),
    ]
    if with_costs:
        aggs += [
            F.sum("_actual").cast(MONEY).alias("cost_actual"),
            F.sum("_expected").cast(MONEY).alias("cost_expected"),
            F.sum(F.col("_actual") + F.col("_expected")).cast(MONEY).alias("cost_total"),
        ]
    aggs += [
        F.min(F.when(q > 0, d)).alias("first_receipt"),
        F.max(F.when(_is_receipt(et, doc), d)).alias("last_receipt"),
        F.max(F.when((et == SALE) & doc.isin(ESCAPED_BLANK_DOC, SALES_SHIPMENT), d)).alias("last_sale"),
        F.max(F.when((et == TRANSFER) & (doc == TRANSFER_SHIPMENT), d)).alias("last_transfer_out"),
        F.sum(F.when(_is_received(et, doc), q)).cast(MONEY).alias("qty_received"),
        (-F.sum(F.when(et == SALE, q))).cast(MONEY).alias("qty_sold"),
    ]
    return ledger.groupBy(*K).agg(*aggs)


def stock_on_hand(inp: Inputs) -> DataFrame:
    """Quantity on hand, remaining quantity and inventory cost per stock key."""
    m = ledger_measures(ledger_with_costs(inp))
    return m.select(*K, "qty_on_hand", "qty_remaining", "cost_actual", "cost_expected", "cost_total")


def movement_dates(inp: Inputs) -> DataFrame:
    """First and last receipt, last sale and last transfer-out per stock key."""
    m = ledger_measures(inp.ledger, with_costs=False)
    return m.select(*K, "first_receipt", "last_receipt", "last_sale", "last_transfer_out")


def received_and_sold(inp: Inputs) -> DataFrame:
    """Lifetime received and sold quantity per stock key."""
    m = ledger_measures(inp.ledger, with_costs=False)
    return m.select(*K, "qty_received", "qty_sold")


def age_band(date_col: Column, as_of, prefix: str, never: str) -> tuple[Column, Column]:
    """(label, sort) of the age of a date on ``as_of``; NULL gives sort 9."""
    age = F.datediff(lit_date(as_of), date_col)
    label = F.when(date_col.isNull(), F.lit(never))
    sort = F.when(date_col.isNull(), F.lit(9))
    for i, bound in enumerate(AGE_BAND_BOUNDS):
        label = label.when(age <= bound, F.lit(f"{prefix} {AGE_BAND_LABELS[i]}"))
        sort = sort.when(age <= bound, F.lit(i + 1))
    label = label.otherwise(F.lit(f"{prefix} {AGE_BAND_LABELS[-1]}"))
    sort = sort.otherwise(F.lit(len(AGE_BAND_BOUNDS) + 1))
    return label, sort.cast("int")


def ageing_columns(settings: Settings) -> list[Column]:
    rl, rs = age_band(F.col("last_receipt"), settings.as_of, "L_Rec", "Not received yet")
    sl, ss = age_band(F.col("last_sale"), settings.as_of, "L_Sold", "Not sold yet")
    tl, ts = age_band(F.col("last_transfer_out"), settings.as_of, "L_TROut", "Not transferred yet")
    return [rl.alias("receipt_band"), rs.alias("receipt_sort"), sl.alias("sale_band"),
            ss.alias("sale_sort"), tl.alias("transfer_band"), ts.alias("transfer_sort")]


def ageing_bands(inp: Inputs) -> DataFrame:
    """Age band labels and sort codes for last receipt, sale and transfer-out."""
    return movement_dates(inp).select(*K, *ageing_columns(inp.settings))


def recency_columns(settings: Settings) -> list[Column]:
    as_of = lit_date(settings.as_of)
    ws = settings.week_start
    return [
        F.datediff(as_of, F.col("last_sale")).cast("int").alias("days_since_sale"),
        F.datediff(as_of, F.col("last_transfer_out")).cast("int").alias("days_since_transfer"),
        weeks_between(F.col("first_receipt"), as_of, ws).alias("weeks_since_first_receipt"),
        weeks_between(F.col("last_receipt"), as_of, ws).alias("weeks_since_last_receipt"),
    ]


def stock_recency(inp: Inputs) -> DataFrame:
    """Days since last sale and transfer; weeks since first and last receipt."""
    return movement_dates(inp).select(*K, *recency_columns(inp.settings))


def dead_stock(inp: Inputs, days: int | None = None) -> DataFrame:
    """Stock keys with stock on hand that have not sold for ``days`` days."""
    days = inp.settings.dead_stock_days if days is None else days
    m = ledger_measures(ledger_with_costs(inp))
    since = F.datediff(lit_date(inp.settings.as_of), F.col("last_sale"))
    return (m.filter((F.col("qty_on_hand") > 0) & (F.col("last_sale").isNull() | (since > days)))
            .select(*K, "qty_on_hand", "cost_total", "last_sale",
                    since.cast("int").alias("days_since_sale")))


def negative_stock(inp: Inputs) -> DataFrame:
    """Stock keys whose ledger balance is below zero."""
    return stock_on_hand(inp).filter(F.col("qty_on_hand") < 0).select(*K, "qty_on_hand", "cost_total")


def stock_valuation_by_location(inp: Inputs) -> DataFrame:
    """Quantity and inventory value on hand per company and location."""
    soh = stock_on_hand(inp)
    return soh.groupBy("company_name", "location_code").agg(
        F.sum("qty_on_hand").cast(MONEY).alias("qty_on_hand"),
        F.sum("cost_total").cast(MONEY).alias("cost_total"),
        F.count(F.when(F.col("qty_on_hand") != 0, 1)).alias("skus_in_stock"),
    )


def encode_enums(inp: Inputs) -> DataFrame:
    """Ledger entry and document types as small integers; exact match only."""
    return inp.ledger.select(
        "company_name", "entry_no",
        encode("entry_type", ENTRY_TYPE_CODES).alias("entry_type_code"),
        encode("document_type", DOCUMENT_TYPE_CODES).alias("document_type_code"),
    )


def normalize_enum_text(inp: Inputs) -> DataFrame:
    """Every raw enum value in the ledger extract, decoded, with its count."""
    raw = inp.staging("item_ledger_entries").select(F.explode(F.array(
        F.struct(F.lit("entry_type").alias("column_name"), F.col("entry_type").alias("raw_value")),
        F.struct(F.lit("document_type").alias("column_name"), F.col("document_type").alias("raw_value")),
        F.struct(F.lit("item_tracking").alias("column_name"), F.col("item_tracking").alias("raw_value")),
    )).alias("v")).select("v.*")
    return (raw.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw_value", decode_escapes("raw_value").alias("decoded_value"), "rows"))


def monthly_stock_movements(inp: Inputs) -> DataFrame:
    """Inbound and outbound quantity per location, month and raw entry type."""
    d = parse_text_date("posting_date")
    q = F.col("quantity")
    zero = F.lit(0).cast(MONEY)
    return (inp.ledger.withColumn("_d", d).filter(F.col("_d").isNotNull())
            .groupBy("company_name", "location_code", F.trunc("_d", "month").alias("month"), "entry_type")
            .agg(F.coalesce(F.sum(F.when(q > 0, q)), zero).cast(MONEY).alias("qty_in"),
                 F.coalesce(-F.sum(F.when(q < 0, q)), zero).cast(MONEY).alias("qty_out"),
                 F.count(F.lit(1)).alias("entries")))


def running_sum(df: DataFrame, keys, order: list[Column], value: str, chunk: Column,
                out: str) -> DataFrame:
    """Running sum of ``value`` within ``keys`` by ``order``, split into chunks.

    A plain window would put all rows of one key in one task.  Rows are split
    by ``chunk`` (which must not decrease along ``order``), summed within each
    chunk, and offset by the total of the earlier chunks of the key, which is
    a window over the few chunk totals only.
    """
    keyed = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    part = keyed.withColumn("_part_sum", F.sum(value).over(within))
    totals = keyed.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    earlier = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_sum").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_chunk").alias("_o_chunk"),
                             "_offset")
    cond = F.lit(True)
    for k in keys:
        cond = cond & part[k].eqNullSafe(offsets[f"_o_{k}"])
    cond = cond & part["_chunk"].eqNullSafe(offsets["_o_chunk"])
    joined = part.join(offsets, cond, "left")
    return (joined.withColumn(out, F.col("_part_sum") + F.col("_offset"))
            .drop("_chunk", "_part_sum", "_offset", "_o_chunk", *[f"_o_{k}" for k in keys]))


def _first_in_first_out(inp: Inputs) -> DataFrame:
    """Each inbound entry with its posting date ``_d`` and what the outbound ones leave of it."""
    led = inp.ledger.withColumn("_d", parse_text_date("posting_date"))
    inbound = led.filter(F.col("quantity") > 0)
    out_total = led.filter(F.col("quantity") < 0).groupBy(*K).agg(
        (-F.sum("quantity")).alias("_out_total"))
    order = [F.col("_d").asc_nulls_last(), F.col("entry_no").asc()]
    chunk = F.coalesce(F.year("_d") * 100 + F.month("_d"), F.lit(999999))
    cum = running_sum(inbound, list(K), order, "quantity", chunk, "_cum_in")
    joined = join_on_k(cum, out_total, "left")
    avail = F.col("_cum_in") - F.coalesce(F.col("_out_total"), F.lit(0))
    fifo = F.least(F.greatest(avail, F.lit(0)), F.col("quantity"))
    return joined.withColumn("fifo_remaining", fifo.cast(MONEY))


def fifo_remaining_check(inp: Inputs) -> DataFrame:
    """Remaining quantity of each receipt recomputed first-in-first-out."""
    return _first_in_first_out(inp).select(*K, "entry_no", F.col("quantity").cast(MONEY).alias("quantity"),
                                           F.col("remaining_quantity").cast(MONEY).alias("remaining_quantity"), "fifo_remaining")


def stock_value_by_age(inp: Inputs) -> DataFrame:
    """Quantity and value of stock on hand by the age of the receipts it stems from.

    What is on hand stems from the latest receipts.  Each one's cost is shared
    among its units, those that have left included.  Values are summed as
    decimals, so that the order of receipts does not show in the last digits.
    """
    held = _first_in_first_out(inp).where("fifo_remaining > 0").select(*K, "entry_no", "_d", "quantity", "fifo_remaining")
    nothing = F.lit(0).cast(MONEY)
    cost = (F.coalesce("_actual", nothing) + F.coalesce("_expected", nothing)).cast("double")
    _, age = age_band(F.col("_d"), inp.settings.as_of, "", "")
    return held.join(entry_costs(inp), ["company_name", "entry_no"], "left").groupBy(*K, age.alias("age_sort")).agg(
        F.sum("fifo_remaining").cast(MONEY).alias("quantity"),
        F.sum((F.col("fifo_remaining").cast("double") / F.col("quantity").cast("double") * cost).cast("decimal(28,10)"))
        .cast("double").alias("value"),
        F.count("*").alias("receipts"))


def stockout_days(inp: Inputs, days: int = 56) -> DataFrame:
    """How long each stock key was out of stock over the ``days`` up to as_of, and the sales that probably cost.

    A key counts from its first dated entry on, and is out of stock on a day that
    ends with a balance of zero or less.  ``lost_units`` takes the units sold per
    day in stock for the days out; it is NULL without a day in stock.
    """
    start, day = inp.settings.as_of - dt.timedelta(days=days - 1), parse_text_date("posting_date")
    entries = inp.ledger.select(*K, "entry_type", "quantity", day.alias("day")).where(F.col("day") <= lit_date(inp.settings.as_of))
    sold = F.when((F.col("entry_type") == SALE) & (F.col("day") >= lit_date(start)), -F.col("quantity"))
    # All that came before the period makes up the balance it opens with.
    moved = entries.groupBy(*K, F.greatest("day", lit_date(start)).alias("since")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("moved"), F.sum(sold).alias("sold"))
    in_order = Window.partitionBy(*K).orderBy("since")
    until = F.coalesce(F.lead("since").over(in_order), F.date_add(lit_date(inp.settings.as_of), 1))
    spans = moved.select(*K, "since", "sold", F.datediff(until, "since").alias("length"), (F.sum("moved").over(in_order) <= 0).alias("out"))
    # Spans out of stock in a row share the number of spans in stock before them.
    runs = spans.withColumn("run", F.count_if(~F.col("out")).over(in_order)).groupBy(*K, "run").agg(
        F.sum(F.when(F.col("out"), F.col("length"))).alias("out"), F.sum(F.when(~F.col("out"), F.col("length"))).alias("in_stock"),
        F.sum("sold").alias("sold"))
    total = runs.groupBy(*K).agg(
        F.sum("out").alias("days_out"), F.max("out").alias("longest_run"), F.coalesce(F.sum("in_stock"), F.lit(0)).alias("days_in_stock"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast(MONEY).alias("units_sold")).where("days_out > 0")
    lost = F.col("days_out") * F.col("units_sold").cast("double") / F.nullif("days_in_stock", F.lit(0))
    return total.withColumn("lost_units", lost)


def ledger_cost_reconciliation(inp: Inputs) -> DataFrame:
    """Ledger entries whose value entries are missing, orphaned or disagree.

    A quantity that is NULL agrees with nothing.
    """
    led = inp.ledger.select("company_name", "entry_no", "quantity",
                            F.col("location_code").alias("_led_loc"))
    val = inp.values.select("company_name", F.col("item_ledger_entry_no").alias("entry_no"),
                            "item_ledger_entry_quantity", F.col("location_code").alias("_val_loc"))
    return _reconcile(led, val)


def _reconcile(led: DataFrame, val: DataFrame) -> DataFrame:
    """One row per (entry, issue); quantities are NULL where absent."""
    per_entry = val.groupBy("company_name", "entry_no").agg(
        F.sum("item_ledger_entry_quantity").alias("valued_qty"),
        F.count(F.lit(1)).alias("_rows"),
    )
    loc_diff = (val.join(led.select("company_name", "entry_no", "_led_loc"), ["company_name", "entry_no"])
                .filter(~F.col("_val_loc").eqNullSafe(F.col("_led_loc")))
                .select("company_name", "entry_no").distinct())
    led_p = led.withColumn("_in_led", F.lit(True))
    joined = led_p.join(per_entry, ["company_name", "entry_no"], "full")
    joined = joined.join(loc_diff.withColumn("_loc_bad", F.lit(True)), ["company_name", "entry_no"], "left")
    in_led = F.col("_in_led").isNotNull()
    in_val = F.col("_rows").isNotNull()
    issues = F.array_compact(F.array(
        F.when(in_led & ~in_val, F.lit("missing_value")),
        F.when(in_led & in_val & ~F.coalesce(F.col("valued_qty") == F.col("quantity"), F.lit(False)), F.lit("quantity_mismatch")),
        F.when(in_led & F.col("_loc_bad").isNotNull(), F.lit("location_mismatch")),
        F.when(~in_led & in_val, F.lit("orphan_value")),
    ))
    return joined.select(
        "company_name", "entry_no", F.explode(issues).alias("issue"),
        F.col("quantity").cast(MONEY).alias("ledger_qty"), F.col("valued_qty").cast(MONEY).alias("valued_qty"))


def inventory_turnover(inp: Inputs) -> DataFrame:
    """Turnover and margin return on stock per item over the twelve full months before as_of's month.

    The stock value is the mean cost of the item's entries at the twelve month
    ends.  An entry counts at each month end from its posting on, so its cost
    is weighted by their number and the ledger is read once.  Both ratios are
    NULL where the stock value is not above zero.
    """
    end = inp.settings.as_of.replace(day=1)
    start = lit_date(end.replace(year=end.year - 1))
    end = lit_date(end)
    item = ("company_name", "item_no")
    nothing = F.lit(0).cast(MONEY)

    lines = inp.pos.select(*item, parse_text_date("date").alias("day"), "net_amount").filter(F.col("day") < end)
    sold = lines.groupBy(*item).agg(F.sum(F.when(F.col("day") >= start, F.col("net_amount"))).alias("net_sales"))

    values = inp.values.filter(F.col("item_ledger_entry_no").isNotNull()).groupBy(
        "company_name", F.col("item_ledger_entry_no").alias("entry_no")).agg(
        (F.coalesce(F.sum("cost_amount_actual"), nothing) + F.coalesce(F.sum("cost_amount_expected"), nothing)).alias("cost"))
    entries = inp.ledger.select(*item, "entry_no", "entry_type", parse_text_date("posting_date").alias("day"))
    entries = entries.filter(F.col("day") < end).join(values, ["company_name", "entry_no"], "left")
    months_held = F.least(F.lit(12), F.months_between(end, F.trunc("day", "month")).cast("int")).cast("decimal(2,0)")
    held = entries.groupBy(*item).agg(
        (-F.sum(F.when((F.col("entry_type") == SALE) & (F.col("day") >= start), F.col("cost")))).alias("cost_of_sales"),
        F.sum(F.col("cost") * months_held).alias("cost_months"))

    both = sold.unionByName(held, allowMissingColumns=True).groupBy(*item).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("net_sales", "cost_of_sales", "cost_months")))
    margin = (F.col("net_sales") - F.col("cost_of_sales")).cast(MONEY)
    value = F.col("cost_months").cast("double") / 12
    return both.select(
        *item, "net_sales", "cost_of_sales", margin.alias("gross_margin"), value.alias("stock_value"),
        F.when(value > 0, F.col("cost_of_sales").cast("double") / value).alias("turnover"),
        F.when(value > 0, margin.cast("double") / value).alias("margin_return"))
