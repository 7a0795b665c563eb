"""Stock reports: valuation of inbound stock, the has-stock flag, and the
current stock report with its detailed and snapshot forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import MONEY, times
from tillstock.plans.inputs import K, Inputs
from tillstock.plans.pricing import current_item_price, current_variant_price
from tillstock.plans.stock import stock_on_hand
from tillstock.plans.transfers import goods_in_transit, unshipped_per_key


def item_price_cascade(inp: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lookups for the active price: variant price, item price, item card."""
    vp = current_variant_price(inp).select("company_name", "item_no", "variant_code",
                                           F.col("unit_price").alias("_vp"), F.col("on_markdown").alias("_vmd"))
    ip = current_item_price(inp).select("company_name", "item_no", F.col("unit_price").alias("_ip"),
                                        F.col("on_markdown").alias("_imd"))
    cards = inp.current("item_cards").select(
        "company_name", F.col("no").alias("item_no"), F.col("unit_cost").alias("_unit_cost"),
        F.col("current_active_price").alias("_card_price"), F.col("unit_price").alias("_card_unit_price"))
    return vp, ip, cards


def with_prices(df: DataFrame, inp: Inputs) -> DataFrame:
    vp, ip, cards = item_price_cascade(inp)
    out = (df.join(vp, ["company_name", "item_no", "variant_code"], "left")
           .join(ip, ["company_name", "item_no"], "left")
           .join(cards, ["company_name", "item_no"], "left"))
    return out.withColumn("_active_price", F.coalesce("_vp", "_ip", "_card_price"))


def inbound_valuation(inp: Inputs) -> DataFrame:
    """Cost and retail value of stock in transit and of unshipped transfer quantity."""
    transit = goods_in_transit(inp).select(*K, F.col("qty").alias("transit_qty"),
                                           F.lit(None).cast(MONEY).alias("unshipped_qty"))
    unshipped = unshipped_per_key(inp).select(*K, F.lit(None).cast(MONEY).alias("transit_qty"), "unshipped_qty")
    per_key = transit.unionByName(unshipped).groupBy(*K).agg(
        F.sum("transit_qty").cast(MONEY).alias("transit_qty"),
        F.sum("unshipped_qty").cast(MONEY).alias("unshipped_qty"))
    priced = with_prices(per_key, inp)
    return priced.select(
        *K, "transit_qty",
        times("transit_qty", "_unit_cost").alias("transit_cost"),
        times("transit_qty", "_active_price").alias("transit_retail"),
        "unshipped_qty",
        times("unshipped_qty", "_unit_cost").alias("unshipped_cost"),
        times("unshipped_qty", "_active_price").alias("unshipped_retail"))


def has_stock(inp: Inputs) -> DataFrame:
    """'YES' for stock keys with stock on hand plus in transit other than zero."""
    soh = stock_on_hand(inp).select(*K, F.col("qty_on_hand").alias("_on_hand"),
                                    F.lit(None).cast(MONEY).alias("_transit"))
    git = goods_in_transit(inp).select(*K, F.lit(None).cast(MONEY).alias("_on_hand"),
                                       F.col("qty").alias("_transit"))
    per_key = soh.unionByName(git).groupBy(*K).agg(F.sum("_on_hand").alias("_on_hand"),
                                                  F.sum("_transit").alias("_transit"))
    total = F.coalesce("_on_hand", F.lit(0)) + F.coalesce("_transit", F.lit(0))
    return per_key.select(*K, F.when(total != 0, F.lit("YES")).otherwise(F.lit("NO")).alias("has_stock"))


# ---------------------------------------------------------------- the stock report

def _part(df: DataFrame, cols: dict, flags: dict) -> DataFrame:
    sel = [F.col(k) for k in K]
    sel += [(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in cols.items()]
    sel += [F.lit(v).alias(f) for f, v in flags.items()]
    keyed = F.lit(True)
    for k in K:
        keyed = keyed & F.col(k).isNotNull()
    return df.filter(keyed).select(*sel)


def stock_measures(inp: Inputs) -> DataFrame:
    """All measures per stock key; written once to the checkpoint folder in
    report jobs, since it is one row per key and every later step reads it."""
    def build():
        m = _stock_measures(inp)
        if inp.materialize:
            from tillstock.session import work_root
            work_root(inp.spark)
            return m.checkpoint(eager=True)
        return m
    return inp.memo("stock_measures", build)


def _stock_measures(inp: Inputs) -> DataFrame:
    """Every stock measure per stock key, from one tagged union and one aggregate.

    Each measure is first reduced to one row per key; rows with a NULL key
    part are dropped (they can match nothing).  Keys enter the report spine
    through every measure except unposted POS sales and 56-day sales.
    """
    from tillstock.plans import documents, sales, stock, transfers
    spine = {"_in_spine": 1}
    ledger = stock.ledger_measures(stock.ledger_with_costs(inp))
    parts = [
        _part(ledger, {c: c for c in ledger.columns if c not in K}, {**spine}),
        _part(sales.unposted_pos_sales(inp, _location_codes(inp)), {"qty_unposted": "quantity"},
              {"_has_unposted": 1}),
        _part(transfers.transfer_outbound(inp), {"qty_on_transfer_out": "qty"}, spine),
        _part(documents.open_sales_orders(inp), {"qty_on_sales_orders": "qty"}, spine),
        _part(documents.quality_hold(inp), {"qty_quality_hold": "qty"}, spine),
        _part(transfers.goods_in_transit(inp), {"qty_in_transit": "qty"}, {**spine, "_has_transit": 1}),
        _part(documents.purchase_returns(inp), {"qty_purchase_returns": "qty"},
              {**spine, "_has_purchase_returns": 1}),
        _part(documents.reserved_stock(inp), {"qty_reserved": "qty"}, {**spine, "_has_reserved": 1}),
        _part(transfers.unshipped_per_key(inp), {"qty_unshipped": "unshipped_qty"}, spine),
        _part(documents.open_purchase_orders(inp), {"qty_on_order": "qty", "cost_on_order": "cost",
                                                    "retail_on_order": "retail"}, spine),
        _part(sales.weekly_sales_pivot(inp), {
            **{f"wk{i}": f"wk{i}" for i in range(8)}, "total_8_weeks": "total",
            "mean_weekly_sales": "mean", "weeks_with_sales": "weeks_with_sales"}, spine),
        _part(documents.net_sales_56_days(inp, _credit_memo_lines(inp)), {"qty_sold_56d": "qty_sold_56d"}, {}),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    value_cols = [c for c in union.columns if c not in K]
    return union.groupBy(*K).agg(*[F.max(c).alias(c) for c in value_cols])


def _location_codes(inp: Inputs) -> DataFrame:
    from tillstock.plans.dimensions import dim_location
    return dim_location(inp)


def _credit_memo_lines(inp: Inputs) -> DataFrame:
    from tillstock.plans.dimensions import dim_location, dim_store
    from tillstock.plans.documents import fact_credit_memo
    return fact_credit_memo(inp, dim_store(inp), dim_location(inp))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def available_column():
    return (_zero("qty_on_hand") - _zero("qty_quality_hold") - _zero("qty_on_transfer_out")
            - _zero("qty_on_sales_orders") + _zero("qty_unposted") + _zero("qty_purchase_returns")
            - _zero("qty_reserved")).cast(MONEY)


def active_filter():
    def flag(c):
        return F.col(c).isNotNull()
    nonzero = [F.coalesce(F.col(c) != 0, F.lit(False)) for c in ("cost_total", "qty_on_hand", "qty_remaining")]
    cond = flag("_has_transit") | flag("_has_purchase_returns") | flag("_has_reserved") | flag("_has_unposted")
    for n in nonzero:
        cond = cond | n
    return cond | (F.col("qty_available") != 0)


def stock_key_spine(inp: Inputs) -> DataFrame:
    """Distinct stock keys of every measure that enters the stock report."""
    return stock_measures(inp).filter(F.col("_in_spine").isNotNull()).select(*K)


def available_to_sell(inp: Inputs) -> DataFrame:
    """Available quantity per spine key and the measures it is made of (NULL as 0)."""
    m = stock_measures(inp).filter(F.col("_in_spine").isNotNull())
    return m.select(*K, "qty_on_hand", "qty_quality_hold", "qty_on_transfer_out", "qty_on_sales_orders",
                    "qty_unposted", "qty_purchase_returns", "qty_reserved",
                    available_column().alias("qty_available"))


def active_stock_filter(inp: Inputs) -> DataFrame:
    """Spine keys with activity: unposted sales, transit, returns or
    reservations, or non-zero cost, stock, remaining or available quantity."""
    m = stock_measures(inp).filter(F.col("_in_spine").isNotNull()).withColumn("qty_available", available_column())
    return m.filter(active_filter()).select(
        *K, F.col("_has_unposted").isNotNull().alias("has_unposted"),
        F.col("_has_transit").isNotNull().alias("has_transit"),
        F.col("_has_purchase_returns").isNotNull().alias("has_purchase_returns"),
        F.col("_has_reserved").isNotNull().alias("has_reserved"),
        "cost_total", "qty_on_hand", "qty_remaining", "qty_available")


def current_stock_core(inp: Inputs) -> DataFrame:
    """The active stock keys with every measure, dimension key and price."""
    from tillstock.plans import loads, stock
    from tillstock.plans.dimensions import dim_item_variant
    m = stock_measures(inp).filter(F.col("_in_spine").isNotNull()).withColumn("qty_available", available_column())
    m = m.filter(active_filter())
    items = loads.load_table(inp.spark, inp.staging_dir, "item_cards", refresh=False).select(
        "company_name", F.col("no").alias("item_no"), "item_skey")
    variants = (loads.load_table(inp.spark, inp.staging_dir, "item_variants", refresh=False)
                .filter(F.col("item_no").isNotNull() & F.col("variant").isNotNull())
                .select("company_name", "item_no", F.col("variant").alias("variant_code"), "item_variant_skey"))
    locations = loads.load_table(inp.spark, inp.staging_dir, "locations", refresh=False).select(
        "company_name", F.col("code").alias("location_code"), "location_skey")
    var_price = dim_item_variant(inp).select("company_name", "item_no", F.col("variant").alias("variant_code"),
                                             F.col("price").alias("_variant_dim_price"))
    vp, ip, cards = item_price_cascade(inp)
    j = (m.join(locations, ["company_name", "location_code"], "left")
         .join(items, ["company_name", "item_no"], "left")
         .join(variants, ["company_name", "item_no", "variant_code"], "left")
         .join(var_price, ["company_name", "item_no", "variant_code"], "left")
         .join(vp, ["company_name", "item_no", "variant_code"], "left")
         .join(ip, ["company_name", "item_no"], "left")
         .join(cards, ["company_name", "item_no"], "left"))
    active = F.coalesce("_vp", "_ip", "_card_unit_price")
    s = inp.settings
    return j.select(
        *K, "location_skey", "item_skey", "item_variant_skey",
        F.coalesce("_variant_dim_price", "_card_price").cast(MONEY).alias("unit_price"),
        "qty_on_hand", "qty_remaining", "cost_actual", "cost_expected", "cost_total",
        "qty_unposted", "qty_on_sales_orders", "qty_on_transfer_out", "qty_available", "qty_quality_hold",
        "qty_in_transit", times("qty_in_transit", "_unit_cost").alias("cost_in_transit"),
        times(active, "qty_in_transit").alias("retail_in_transit"),
        "qty_purchase_returns", "qty_reserved", "qty_on_order", "cost_on_order", "retail_on_order",
        active.cast(MONEY).alias("active_unit_price"), F.coalesce("_vmd", "_imd").alias("on_markdown"),
        "first_receipt", "last_receipt", "last_transfer_out", "last_sale",
        *stock.recency_columns(s),
        "qty_unshipped", times(active, "qty_unshipped").alias("retail_unshipped"),
        times("qty_unshipped", "_unit_cost").alias("cost_unshipped"),
        F.when(_zero("qty_on_hand") + _zero("qty_in_transit") != 0, F.lit("YES")).otherwise(F.lit("NO")).alias("has_stock"),
        "qty_sold_56d", "qty_received", "qty_sold",
        *stock.ageing_columns(s),
        *[f"wk{i}" for i in range(8)],
        "total_8_weeks", "mean_weekly_sales", "weeks_with_sales",
    )


def current_stock(inp: Inputs) -> DataFrame:
    """The stock report: one row per active stock key with stock, availability,
    value, age and weekly sales.  Location, item and variant are given by
    their surrogate keys; the detailed report names them."""
    return current_stock_core(inp).drop(*K)
