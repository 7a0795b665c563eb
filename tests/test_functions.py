"""Column functions on values built by the tests, odd ones included."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillstock.functions.dates import parse_text_date, text_date_form, week_start, weeks_between
from tillstock.functions.enums import DOCUMENT_TYPE_CODES, ENTRY_TYPE_CODES, encode
from tillstock.functions.numbers import round_to_int, times
from tillstock.functions.text import decode_escapes, decode_flag, decode_spaces


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_text_dates(spark):
    values = ["2024-03-15", "15/03/2024", "2023-02-30", "31/02/2023", "0001-01-01", "", "   ", None, "2024",
              "1/2/2024", "2024-3-5", "junk"]
    rows = _one_col(spark, values).select("v", parse_text_date("v").alias("d"), text_date_form("v").alias("f")).collect()
    got = {r["v"]: (r["d"], r["f"]) for r in rows}
    assert got["2024-03-15"] == (dt.date(2024, 3, 15), "iso")
    assert got["15/03/2024"] == (dt.date(2024, 3, 15), "dmy")
    assert got["2023-02-30"] == (None, "invalid")
    assert got["31/02/2023"] == (None, "invalid")
    assert got["0001-01-01"] == (dt.date(1, 1, 1), "iso")
    assert got[""] == (None, "blank") and got["   "] == (None, "blank") and got[None] == (None, "null")
    for odd in ("2024", "1/2/2024", "2024-3-5", "junk"):
        assert got[odd] == (None, "invalid")


def test_weeks_start_monday_or_sunday(spark):
    days = [dt.date(2024, 3, 10), dt.date(2024, 3, 11), dt.date(2024, 3, 16), dt.date(2024, 3, 17)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", week_start("d").alias("mon"), week_start("d", "sunday").alias("sun")).collect()
    got = {r["d"]: (r["mon"], r["sun"]) for r in rows}
    assert got[dt.date(2024, 3, 10)] == (dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    assert got[dt.date(2024, 3, 11)] == (dt.date(2024, 3, 11), dt.date(2024, 3, 10))
    assert got[dt.date(2024, 3, 17)] == (dt.date(2024, 3, 11), dt.date(2024, 3, 17))
    # Sunday to the next day counts one week boundary for Monday weeks
    one = df.limit(1).select(weeks_between(F.lit("2024-03-10").cast("date"), F.lit("2024-03-11").cast("date"))
                             .alias("w")).first()["w"]
    assert one == 1


def test_escapes_flags_and_codes(spark):
    df = _one_col(spark, ["Positive_x0020_Adjmt_x002E_", "Sales Shipment", "True", "TRUE", "False", " ", None])
    rows = df.select("v", decode_escapes("v").alias("e"), decode_spaces("v").alias("s"),
                     decode_flag("v", "YES", "NO").alias("f"),
                     encode("v", DOCUMENT_TYPE_CODES).alias("doc"),
                     encode(decode_escapes("v"), ENTRY_TYPE_CODES).alias("et")).collect()
    got = {r["v"]: r for r in rows}
    assert got["Positive_x0020_Adjmt_x002E_"]["e"] == "Positive Adjmt."
    assert got["Positive_x0020_Adjmt_x002E_"]["s"] == "Positive Adjmt_x002E_"
    assert got["Positive_x0020_Adjmt_x002E_"]["et"] is None
    assert got["Sales Shipment"]["doc"] == 1
    assert got[" "]["doc"] is None and got[None]["doc"] is None
    assert (got["True"]["f"], got["TRUE"]["f"], got["False"]["f"]) == ("YES", None, "NO")


def test_rounding_and_products(spark):
    d = decimal.Decimal
    df = spark.createDataFrame([(d("2.5"), d("-2.5"), d("123456.12345"), d("0.00001"))],
                               "a decimal(38,20), b decimal(38,20), c decimal(38,20), e decimal(38,20)")
    r = df.select(round_to_int("a").alias("a"), round_to_int("b").alias("b"),
                  times("c", "e").alias("p")).first()
    assert (r["a"], r["b"]) == (3, -3)
    assert r["p"] == d("1.2345612345")


def test_products_keep_small_fractions_and_large_values(spark):
    d = decimal.Decimal
    pairs = [("3000000000000.5", "2"), ("0.0000000001", "0.5"), ("-12.345678901234", "1000.25"), ("-0.5", "-0.25"), (None, "1")]
    df = spark.createDataFrame([(i, a and d(a), d(b)) for i, (a, b) in enumerate(pairs)],
                               "i int, a decimal(38,20), b decimal(38,20)")
    got = {r["i"]: r["p"] for r in df.select("i", times("a", "b").alias("p")).collect()}
    with decimal.localcontext(prec=60):
        assert got == {i: a and d(a) * d(b) for i, (a, b) in enumerate(pairs)}
