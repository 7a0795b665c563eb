"""Point-of-sale analytics: daily and weekly sales, top sellers, sketches of
basket value and item reach, sales trend and weeks of cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.dates import lit_date, parse_text_date, py_week_start, week_start
from tillstock.functions.numbers import MONEY
from tillstock.plans.inputs import K, Inputs, join_on_k

WEEKS_BACK = 8  # weekly sales cover as_of's week and the eight before it
PIVOT_WEEKS = 8


def pos_lines(inp: Inputs) -> DataFrame:
    """Current POS lines with the parsed sales date."""
    return inp.pos.withColumn("sales_date", parse_text_date("date"))


def store_daily_sales(inp: Inputs) -> DataFrame:
    """Units, net sales and transactions per store and day."""
    return (pos_lines(inp).groupBy("company_name", "store_no", "sales_date")
            .agg((-F.sum("quantity")).cast(MONEY).alias("qty_sold"),
                 (-F.sum("net_amount")).cast(MONEY).alias("net_amount"),
                 F.countDistinct("pos_terminal_no", "transaction_no").alias("transactions")))


def fact_daily_sales(inp: Inputs, stores: DataFrame, store_no: str | None = None) -> DataFrame:
    """Daily units and net sales of one store, keyed by its surrogate key."""
    store_no = inp.settings.daily_sales_store if store_no is None else store_no
    keys = stores.select("company_name", "store_no", "store_skey").filter(F.col("store_no") == store_no)
    lines = pos_lines(inp).filter(F.col("store_no") == store_no)
    return (lines.join(keys, ["company_name", "store_no"])
            .groupBy("store_skey", "sales_date")
            .agg((-F.sum("quantity")).cast(MONEY).alias("qty_sold"),
                 (-F.sum("net_amount")).cast(MONEY).alias("net_amount"))
            .select("store_skey", "sales_date", F.col("sales_date").cast("timestamp_ntz").alias("sales_ts"),
                    "qty_sold", "net_amount"))


def abc_classification(inp: Inputs, days: int = 365) -> DataFrame:
    """Each company's items classed by their share of net sales over the ``days`` days up to as_of.

    Class A holds the best sellers up to 80% of a company's sales, B those up to
    95%, C the rest and every item without net sales.
    """
    as_of = lit_date(inp.settings.as_of)
    lines = pos_lines(inp).filter((F.col("sales_date") > F.date_sub(as_of, days)) & (F.col("sales_date") <= as_of)
                                  & F.col("item_no").isNotNull())
    items = lines.groupBy("company_name", "item_no").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("net_sales"))
    # one row per item is left, so a company's window holds its catalogue, not its sales
    ranked = Window.partitionBy("company_name").orderBy(F.col("net_sales").desc(), "item_no")
    sold = F.greatest("net_sales", F.lit(0))
    before = F.coalesce(F.sum(sold).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(sold).over(Window.partitionBy("company_name"))
    return items.select(
        "company_name", "item_no", "net_sales", F.row_number().over(ranked).cast("long").alias("sales_rank"),
        F.when(F.col("net_sales") <= 0, "C").when(before * 100 < total * 80, "A")
        .when(before * 100 < total * 95, "B").otherwise("C").alias("abc_class"))


def top_selling_items(inp: Inputs, top: int = 10, days: int = 28) -> DataFrame:
    """The ``top`` best-selling items per store over the ``days`` days up to as_of."""
    as_of = inp.settings.as_of
    lines = pos_lines(inp).filter(F.col("sales_date").between(lit_date(as_of - dt.timedelta(days=days - 1)),
                                                              lit_date(as_of)))
    sold = (lines.groupBy("company_name", "store_no", "item_no")
            .agg((-F.sum("quantity")).cast(MONEY).alias("qty_sold"))
            .filter(F.col("qty_sold") > 0))
    w = Window.partitionBy("company_name", "store_no").orderBy(
        F.col("qty_sold").desc(), F.col("item_no").asc_nulls_last())
    return (sold.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("company_name", "store_no", F.col("rank").cast("int"), "item_no", "qty_sold"))


def approx_distinct_items_per_store(inp: Inputs, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct items sold per store, over every extract row."""
    return (inp.staging("pos_sales_entries").groupBy("company_name", "store_no")
            .agg(F.approx_count_distinct("item_no", rsd).cast("double").alias("distinct_items")))


def approx_basket_quantiles(inp: Inputs, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile basket value per store, from a quantile sketch."""
    baskets = (inp.pos.groupBy("company_name", "store_no", "pos_terminal_no", "transaction_no")
               .agg((-F.sum("net_amount")).cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (baskets.groupBy("company_name", "store_no").agg(q.alias("_q"))
            .select("company_name", "store_no", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_top_items(inp: Inputs, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of all units sold.

    Units per item are summed with a partial (map-side) aggregate, which is
    exact and as cheap as a frequency sketch; the grand total is one scalar.
    """
    units = (inp.pos.groupBy("company_name", "item_no")
             .agg((-F.sum("quantity")).alias("units")))
    total = units.agg(F.sum("units")).first()[0]
    if total is None:
        return units.select("company_name", "item_no", F.col("units").cast("double").alias("qty_estimate")).limit(0)
    return (units.filter(F.col("units") >= F.lit(float(total) * share))
            .select("company_name", "item_no", F.col("units").cast("double").alias("qty_estimate")))


def _bridge(inp: Inputs) -> DataFrame:
    return inp.current("store_locations").select("company_name", "store_no", "location_code")


def credited_lines(inp: Inputs) -> DataFrame:
    """Dated POS lines, one for each location that their store is bridged to."""
    return pos_lines(inp).where("sales_date IS NOT NULL").join(_bridge(inp), ["company_name", "store_no"], "left")


def weekly_sales(inp: Inputs) -> DataFrame:
    """Units sold per stock key and week, for as_of's week and the eight before."""
    s = inp.settings
    this_week = py_week_start(s.as_of, s.week_start)
    first = this_week - dt.timedelta(weeks=WEEKS_BACK)
    last = this_week + dt.timedelta(days=6)
    lines = pos_lines(inp).filter(F.col("sales_date").between(lit_date(first), lit_date(last)))
    credited = lines.join(_bridge(inp), ["company_name", "store_no"], "left")
    ws = week_start(F.col("sales_date"), s.week_start)
    return (credited.groupBy("company_name", "location_code", "item_no", "variant_code",
                             ws.alias("week_start"), F.weekofyear("sales_date").alias("week_number"),
                             F.year("sales_date").alias("year"))
            .agg((-F.sum("quantity")).cast(MONEY).alias("qty"))
            .select(*K, "week_start", "week_number", "year",
                    F.concat(F.lit("Week_"), F.date_format("week_start", "MM_dd_yyyy")).alias("week_label"),
                    "qty"))


def weekly_sales_pivot(inp: Inputs) -> DataFrame:
    """Eight weekly sales columns per stock key with total, mean and selling weeks."""
    s = inp.settings
    this_week = py_week_start(s.as_of, s.week_start)
    ws = weekly_sales(inp)
    zero = F.lit(0).cast(MONEY)
    weeks = [F.coalesce(F.sum(F.when(F.col("week_start") == lit_date(this_week - dt.timedelta(weeks=i)),
                                      F.col("qty"))), zero).cast(MONEY).alias(f"wk{i}")
             for i in range(PIVOT_WEEKS)]
    return ws.groupBy(*K).agg(
        *weeks,
        F.sum("qty").cast(MONEY).alias("total"),
        F.round(F.avg("qty"), 2).cast("decimal(38,2)").alias("mean"),
        F.count(F.when(F.col("qty") > 0, 1)).alias("weeks_with_sales"),
    )


def sales_trend_slope(inp: Inputs) -> DataFrame:
    """Least-squares slope of weekly sales over the last eight weeks (units per week)."""
    pivot = weekly_sales_pivot(inp)
    n = PIVOT_WEEKS
    xbar = (n - 1) / 2
    sxx = sum((x - xbar) ** 2 for x in range(n))
    num = sum(F.col(f"wk{i}").cast("double") * ((n - 1 - i) - xbar) for i in range(n))
    mean = sum(F.col(f"wk{i}").cast("double") for i in range(n)) / n
    return pivot.select(*K, (num / sxx).alias("slope"), mean.alias("mean_qty"))


def weeks_of_cover(inp: Inputs, on_hand: DataFrame) -> DataFrame:
    """Weeks current stock lasts at the recent weekly sales rate."""
    pivot = weekly_sales_pivot(inp)
    rate = sum(F.col(f"wk{i}").cast("double") for i in range(PIVOT_WEEKS)) / PIVOT_WEEKS
    rates = pivot.select(*K, rate.alias("weekly_rate"))
    stock = on_hand.filter(F.col("qty_on_hand") > 0).select(*K, "qty_on_hand")
    out = join_on_k(stock, rates, "left")
    cover = F.when(F.col("weekly_rate") > 0, F.col("qty_on_hand").cast("double") / F.col("weekly_rate"))
    return out.select(*K, "qty_on_hand", "weekly_rate", cover.alias("weeks_of_cover"))


def unposted_pos_sales(inp: Inputs, locations: DataFrame) -> DataFrame:
    """Signed POS quantity not yet posted to the ledger, per stock key.

    A line pairs with every status row of the same store, transaction, line,
    item and variant (the terminal is not compared).  It counts once per
    pair that is neither 'Posted' nor NULL, or once if it has no pair, and
    is credited to every location dimension row whose code is the store
    number.
    """
    pair_keys = ["company_name", "store_no", "transaction_no", "line_no", "item_no", "variant_code"]
    status = inp.current("pos_entry_status").select(*pair_keys, F.col("status").alias("_status"),
                                                    F.lit(True).alias("_paired"))
    lines = inp.pos.select(*pair_keys, "quantity")
    paired = lines.join(status, pair_keys, "left")
    counted = paired.filter(F.col("_paired").isNull() | (F.col("_status").isNotNull() & (F.col("_status") != "Posted")))
    locs = locations.filter(F.col("location_skey") != -9).select(
        "company_name", F.col("location_code").alias("store_no"), F.col("location_code"))
    credited = counted.join(locs, ["company_name", "store_no"], "left")
    return credited.groupBy(*K).agg(F.sum("quantity").cast(MONEY).alias("quantity"))


def sell_through_rate(inp: Inputs, on_hand: DataFrame) -> DataFrame:
    """Share of the stock available over the last eight weeks that sold, per
    stock key: units sold / (units sold + units on hand).

    Keys with sales or stock on hand count; the rate is NULL when nothing was
    available (the denominator is not above zero).
    """
    s = inp.settings
    first = py_week_start(s.as_of, s.week_start) - dt.timedelta(weeks=PIVOT_WEEKS - 1)
    sold = (weekly_sales(inp).filter(F.col("week_start") >= lit_date(first))
            .select(*K, F.col("qty").alias("units_sold"), F.lit(None).cast(MONEY).alias("qty_on_hand")))
    stock = on_hand.select(*K, F.lit(None).cast(MONEY).alias("units_sold"), "qty_on_hand")
    per_key = sold.unionByName(stock).groupBy(*K).agg(
        F.sum("units_sold").cast(MONEY).alias("units_sold"), F.sum("qty_on_hand").cast(MONEY).alias("qty_on_hand"))
    available = F.coalesce("units_sold", F.lit(0)) + F.coalesce("qty_on_hand", F.lit(0))
    rate = F.when(available > 0, F.coalesce("units_sold", F.lit(0)).cast("double") / available.cast("double"))
    return per_key.select(*K, "units_sold", "qty_on_hand", rate.alias("sell_through"))
