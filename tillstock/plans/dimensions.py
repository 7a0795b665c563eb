"""Dimensions: items, variants, stores, locations, the store-location bridge,
companies and dates, each with its surrogate key and an unknown member where
facts need one."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstock.config import Settings
from tillstock.functions.dates import date_id, lit_date, parse_text_date
from tillstock.functions.numbers import MONEY
from tillstock.functions.text import decode_flag
from tillstock.plans.inputs import Inputs
from tillstock.plans.loads import load_table
from tillstock.plans.pricing import variant_price_lookup

UNKNOWN_KEY = -9
UNKNOWN = "UnKnown"

ITEM_COLUMNS = ("company_name", "system_row_version", "no", "description", "base_unit_of_measure",
                "unit_price", "unit_cost", "current_active_price", "retail_product_description",
                "division_code_description", "item_category_description", "blocked",
                "system_modified_at")


def _keys_of(inp: Inputs, table: str, skey: str, on: dict[str, str]) -> DataFrame:
    """Surrogate keys from the conformed table, renamed to the joining columns."""
    conformed = load_table(inp.spark, inp.staging_dir, table, refresh=False)
    return conformed.select(skey, *[F.col(src).alias(dst) for dst, src in on.items()])


def dim_item(inp: Inputs) -> DataFrame:
    """The current item card of every item with its surrogate key."""
    keys = _keys_of(inp, "item_cards", "item_skey", {"company_name": "company_name", "no": "no"})
    cards = inp.current("item_cards")
    return cards.join(keys, ["company_name", "no"], "left").select("item_skey", *ITEM_COLUMNS)


def dim_item_variant(inp: Inputs) -> DataFrame:
    """Current variants with their selling price and markdown flag."""
    return inp.memo("dim_item_variant", lambda: _dim_item_variant(inp))


def _dim_item_variant(inp: Inputs) -> DataFrame:
    vp, ip = variant_price_lookup(inp)
    var = inp.current("item_variants")
    joined = (var.join(vp, ["company_name", "item_no", "variant"], "left")
              .join(ip, ["company_name", "item_no"], "left"))
    flag = F.coalesce(F.col("_vmd"), F.col("_imd"))
    return joined.select(
        "company_name", "item_no", "variant", "variant_dimension_1", "variant_dimension_2", "barcode",
        "description", F.coalesce(F.col("_vp"), F.col("_ip")).cast(MONEY).alias("price"),
        F.when(flag == "TRUE", F.lit("Y")).otherwise(F.lit("N")).alias("option_on_md"))


def _unknown_row(spark: SparkSession, schema: str, values: dict) -> DataFrame:
    cols = []
    for part in schema.split(","):
        name, dtype = part.strip().split(" ")
        cols.append(F.lit(values.get(name)).cast(dtype).alias(name))
    return spark.range(1).select(*cols)


STORE_SCHEMA = ("store_skey long, company_name string, store_no string, name string, city string, "
                "location_code string, store_type string, store_status string")


def dim_store(inp: Inputs) -> DataFrame:
    """Current stores with an open or closed status, plus the unknown member."""
    return inp.memo("dim_store", lambda: _dim_store(inp))


def _dim_store(inp: Inputs) -> DataFrame:
    keys = _keys_of(inp, "stores", "store_skey", {"company_name": "company_name", "no": "no"})
    stores = inp.current("stores").join(keys, ["company_name", "no"], "left")
    known = stores.select(
        "store_skey", "company_name", F.col("no").alias("store_no"), "name", "city", "location_code",
        "store_type", decode_flag("store_closed", "CLOSED", "OPEN").alias("store_status"))
    unknown = _unknown_row(inp.spark, STORE_SCHEMA, {
        "store_skey": UNKNOWN_KEY, "company_name": UNKNOWN, "store_no": UNKNOWN})
    return known.unionByName(unknown)


def dim_store_location(inp: Inputs) -> DataFrame:
    """Bridge from stores to the locations that stock them."""
    return inp.current("store_locations").select("company_name", "store_no", "location_code")


LOCATION_SCHEMA = ("location_skey long, company_name string, store_no string, location_code string, "
                   "location_name string, git_location string, lby_location string, use_adcs string, "
                   "warehouse string, location_status string")


def dim_location(inp: Inputs) -> DataFrame:
    """One row per bridged store-location with decoded flags, plus the unknown member."""
    return inp.memo("dim_location", lambda: _dim_location(inp))


def _dim_location(inp: Inputs) -> DataFrame:
    keys = _keys_of(inp, "locations", "location_skey", {"company_name": "company_name", "code": "code"})
    loc = inp.current("locations").join(keys, ["company_name", "code"], "left")
    bridge = dim_store_location(inp)
    joined = bridge.join(loc.withColumnRenamed("code", "location_code"), ["company_name", "location_code"])
    excluded = inp.settings.excluded_location_keys
    if excluded:
        joined = joined.filter(~F.col("location_skey").isin(*excluded))
    known = joined.select(
        "location_skey", "company_name", "store_no", "location_code",
        F.col("name").alias("location_name"),
        decode_flag("use_as_in_transit", "YES", "NO").alias("git_location"),
        F.when(F.col("location_code").endswith("LBY"), F.lit("YES")).otherwise(F.lit("NO")).alias("lby_location"),
        decode_flag("use_adcs", "YES", "NO").alias("use_adcs"),
        decode_flag("location_is_a_warehouse", "YES", "No").alias("warehouse"),
        decode_flag("closed", "CLOSED", "OPEN").alias("location_status"))
    text = {c: UNKNOWN for c in ("company_name", "location_code", "location_name", "git_location",
                                 "lby_location", "use_adcs", "warehouse", "location_status")}
    unknown = _unknown_row(inp.spark, LOCATION_SCHEMA, {"location_skey": UNKNOWN_KEY, **text})
    return known.unionByName(unknown)


def lookup_key(fact: DataFrame, keys: DataFrame, on: list[str], skey: str) -> DataFrame:
    """Attach a surrogate key by exact natural-key match; a miss gives -9."""
    return fact.join(keys, on, "left").withColumn(skey, F.coalesce(F.col(skey), F.lit(UNKNOWN_KEY)).cast("long"))


def add_ledger_keys(inp: Inputs, entries: DataFrame) -> DataFrame:
    """Ledger entries with their item, variant and location surrogate keys."""
    items = _keys_of(inp, "item_cards", "item_skey", {"company_name": "company_name", "item_no": "no"})
    variants = _keys_of(inp, "item_variants", "item_variant_skey", {
        "company_name": "company_name", "item_no": "item_no", "variant_code": "variant"})
    variants = variants.filter(F.col("company_name").isNotNull() & F.col("item_no").isNotNull()
                               & F.col("variant_code").isNotNull())
    locations = _keys_of(inp, "locations", "location_skey", {
        "company_name": "company_name", "location_code": "code"})
    out = lookup_key(entries, items, ["company_name", "item_no"], "item_skey")
    out = lookup_key(out, variants, ["company_name", "item_no", "variant_code"], "item_variant_skey")
    return lookup_key(out, locations, ["company_name", "location_code"], "location_skey")


def ledger_surrogate_keys(inp: Inputs) -> DataFrame:
    """Item, variant and location surrogate keys of every current ledger entry."""
    entries = inp.ledger.select("company_name", "entry_no", "item_no", "variant_code", "location_code")
    return add_ledger_keys(inp, entries).select("company_name", "entry_no", "item_skey", "item_variant_skey", "location_skey")


# ---------------------------------------------------------------- dates

def _year_of(day: Column, first_month: int) -> Column:
    """The year that starts on the first of ``first_month`` and is named after the calendar year it ends in."""
    return F.year(day) + F.when(F.month(day) >= first_month, 1).otherwise(0) if first_month > 1 else F.year(day)


def _year_start(year: Column, first_month: int) -> Column:
    return F.make_date(year - (1 if first_month > 1 else 0), F.lit(first_month), F.lit(1))


def _periods(day: Column, first_month: int, prefix: str = "") -> dict[str, Column]:
    """Weeks, months, quarters and the year of a day, in years that start on the first of ``first_month``.

    Weeks start on Monday, and the first one may be short.  Ids sort in time.
    """
    year = _year_of(day, first_month)
    month = F.pmod(F.month(day) - first_month, F.lit(12)) + 1
    quarter = F.floor((month - 1) / 3).cast("int") + 1

    def weeks_since(first: Column) -> Column:
        return (F.datediff(F.trunc(day, "week"), F.trunc(first, "week")) / 7 + 1).cast("int")

    week = weeks_since(_year_start(year, first_month))
    columns = {
        "week_id": year * 100 + week, "week_label": F.format_string("%d-W%02d", year, week),
        "week_of_month": weeks_since(F.trunc(day, "month")), "week_code": F.format_string("W%02d", week),
        "month_id": year * 100 + month, "month_of_quarter": F.pmod(month - 1, F.lit(3)) + 1, "month_of_year": month,
        "month_code": F.format_string("M%02d", month), "month_name": F.date_format(day, "MMMM"),
        "month_label": F.format_string("%s %d", F.date_format(day, "MMM"), year),
        "quarter_id": year * 10 + quarter, "quarter_of_year": quarter, "quarter_code": F.format_string("Q%d", quarter),
        "quarter_name": F.format_string("Quarter %d", quarter), "quarter_label": F.format_string("%d-Q%d", year, quarter),
        "year": year, "year_label": F.format_string(f"{prefix[:-1].title()} %d" if prefix else "%d", year)}
    return {f"{prefix}{name}": column for name, column in columns.items()}


def _trading_periods(day: Column, settings: Settings) -> dict[str, Column]:
    """Trading weeks, months and years: whole weeks, dealt to months by a pattern; week 53 falls into the last month."""
    first_month, (first, second, third) = settings.financial_year_start_month, settings.trading_week_pattern
    if first + second + third != 13:
        raise ValueError(f"a trading quarter has 13 weeks, not {settings.trading_week_pattern}")
    year = _year_of(day, first_month)
    begins = [F.trunc(_year_start(year + shift, first_month), "week") for shift in (1, 0, -1)]
    start = F.when(day >= begins[0], begins[0]).when(day >= begins[1], begins[1]).otherwise(begins[2])
    if settings.trading_year_starts:
        given = F.filter(F.array(*map(lit_date, settings.trading_year_starts)), lambda x: x <= day)
        start = F.coalesce(F.array_max(given), start)
    year = _year_of(F.date_add(start, 15), first_month)  # a trading year may start some days early
    week = (F.floor(F.datediff(day, start) / 7) + 1).cast("int")
    in_quarter = F.pmod(week - 1, F.lit(13))
    month = F.when(in_quarter < first, 1).when(in_quarter < first + second, 2).otherwise(3)
    month = F.when(week > 52, 12).otherwise(F.floor((week - 1) / 13) * 3 + month).cast("int")
    return {
        "trading_year": year, "trading_week": week, "trading_month": month,
        "trading_quarter": F.floor((month - 1) / 3).cast("int") + 1, "trading_month_id": year * 100 + month,
        "trading_week_id": year * 100 + week, "trading_week_label": F.format_string("%d-W%02d", year, week),
        "trading_month_label": F.format_string("%d-M%02d", year, month), "trading_year_start": start,
        "trading_day_of_week": F.pmod(F.datediff(day, start), F.lit(7)) + 1}


def calendar(spark: SparkSession, start: Column, end: Column, settings: Settings,
             source: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its place in the calendar,
    fiscal, financial and trading year."""
    base = source if source is not None else spark.range(1)
    days = base.select(F.explode(F.sequence(start, end)).alias("date_day_date"))
    d = F.col("date_day_date")
    columns = {
        "dim_date_id": date_id(d).cast("long"), "date_day": F.date_format(d, "yyyy-MM-dd"), "date_day_date": d,
        "day_of_week_id": F.weekday(d) + 1, "day_of_week": F.date_format(d, "EEE"), "is_weekend": F.weekday(d) >= 5,
        "day_name": F.date_format(d, "EEEE"), "day_label": F.date_format(d, "d MMM yyyy"), "day_of_month": F.dayofmonth(d),
        "day_of_quarter": F.datediff(d, F.trunc(d, "quarter")) + 1, "day_of_year": F.dayofyear(d), "week_of_year": F.weekofyear(d),
        **_periods(d, 1), "calendar_year": F.year(d), "month_end": F.last_day(d), "is_month_end": d == F.last_day(d),
        **_periods(d, settings.fiscal_year_start_month, "fiscal_"),
        **_periods(d, settings.financial_year_start_month, "financial_"), **_trading_periods(d, settings)}
    return days.select(*(column.alias(name) for name, column in columns.items()))


def calendar_for(inp: Inputs) -> DataFrame:
    """The calendar spanning every ledger posting date and the as-of date,
    widened to whole financial years."""
    s = inp.settings
    span = inp.ledger.agg(F.min(parse_text_date("posting_date")).alias("lo"),
                          F.max(parse_text_date("posting_date")).alias("hi"))
    lo = F.least(F.col("lo"), lit_date(s.as_of))
    hi = F.greatest(F.col("hi"), lit_date(s.as_of))
    fm0 = s.financial_year_start_month
    start = F.make_date(F.when(F.month(lo) >= fm0, F.year(lo)).otherwise(F.year(lo) - 1), F.lit(fm0), F.lit(1))
    end = F.date_sub(F.add_months(F.make_date(F.when(F.month(hi) >= fm0, F.year(hi)).otherwise(F.year(hi) - 1),
                                              F.lit(fm0), F.lit(1)), 12), 1)
    return calendar(inp.spark, start, end, s, source=span)


def prior_year_month_end(cal: DataFrame) -> DataFrame:
    """For each month-end day, the month end of the same financial month one
    financial year earlier (none before the calendar starts)."""
    ends = cal.filter(F.col("is_month_end")).select(
        "date_day_date", "dim_date_id", "financial_year", "financial_month_of_year")
    prior = ends.select(
        (F.col("financial_year") + 1).alias("financial_year"), "financial_month_of_year",
        F.col("date_day_date").alias("prior_year_month_end"),
        F.col("dim_date_id").alias("prior_year_month_end_id"))
    return (ends.join(prior, ["financial_year", "financial_month_of_year"])
            .select(F.col("date_day_date").alias("month_end"), "dim_date_id", "financial_year",
                    "financial_month_of_year", "prior_year_month_end", "prior_year_month_end_id")
            .distinct())


def dim_date(cal: DataFrame, settings: Settings) -> DataFrame:
    """Calendar with trading-month day numbers, a today flag and prior-year month ends."""
    w = Window.partitionBy("trading_month_id")
    ordered = w.orderBy("date_day_date")
    prior = prior_year_month_end(cal).select(
        F.col("month_end").alias("date_day_date"), "prior_year_month_end", "prior_year_month_end_id")
    return (cal.withColumn("days_in_trading_month", F.count(F.lit(1)).over(w))
            .withColumn("day_of_trading_month", F.row_number().over(ordered))
            .withColumn("is_today", F.col("date_day_date") == lit_date(settings.as_of))
            .withColumn("same_weekday_last_year", F.date_sub("date_day_date", 364))
            .withColumn("leap_date", F.lit(0))
            .join(prior, "date_day_date", "left"))


def dim_company(companies: DataFrame, settings: Settings) -> DataFrame:
    """Company key, name, display name and short name (the name when unmapped)."""
    pairs = []
    for name, short in settings.company_short_names.items():
        pairs += [F.lit(name), F.lit(short)]
    short = F.try_element_at(F.create_map(*pairs), F.col("name")) if pairs else F.lit(None)
    return companies.select(
        F.col("company_skey"), F.col("name").alias("company_name"),
        F.col("display_name").alias("company_display_name"),
        F.coalesce(short, F.col("name")).alias("company"))


