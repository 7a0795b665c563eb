"""Date helpers for text dates and trading weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates arrive as ISO (yyyy-MM-dd) or day first (dd/MM/yyyy).
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_text_date(col) -> Column:
    """Text date to DATE: ISO first, then day first; anything else is NULL.

    The shape is checked before parsing, because Spark's parser accepts some
    partial forms such as a bare year.  Impossible dates give NULL.
    """
    c = _c(col)
    return F.coalesce(
        F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd/MM/yyyy")),
    )


def text_date_form(col) -> Column:
    """Classify a text date as 'iso', 'dmy', 'blank', 'null' or 'invalid'."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.trim(c) == "", F.lit("blank"))
        .when(c.rlike(ISO_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit("iso"))
        .when(c.rlike(DMY_PATTERN) & F.try_to_date(c, "dd/MM/yyyy").isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("invalid"))
    )


def week_start(col, start: str = "monday") -> Column:
    """First day of the week holding the date (Monday or Sunday weeks)."""
    c = _c(col)
    if start == "monday":
        return F.trunc(c, "week")
    if start == "sunday":
        return F.date_sub(F.trunc(F.date_add(c, 1), "week"), 1)
    raise ValueError(f"unknown week start {start!r}")


def py_week_start(day: dt.date, start: str = "monday") -> dt.date:
    """The same rule on a Python date, for literals."""
    if start == "monday":
        return day - dt.timedelta(days=day.weekday())
    if start == "sunday":
        return day - dt.timedelta(days=(day.weekday() + 1) % 7)
    raise ValueError(f"unknown week start {start!r}")


def weeks_between(earlier, later, start: str = "monday") -> Column:
    """Week boundaries crossed from ``earlier`` to ``later``: the difference
    of the two week starts in days, divided by seven."""
    return (F.datediff(week_start(later, start), week_start(earlier, start)) / 7).cast("int")


def date_id(col) -> Column:
    """yyyyMMdd text id of a date."""
    return F.date_format(_c(col), "yyyyMMdd")


def lit_date(day: dt.date) -> Column:
    """A DATE literal; ISO text keeps years before 1000 intact."""
    return F.lit(day.isoformat()).cast("date")
