"""Joins on time: rows in force on a day, and versions valid on a day.

A plain join on ``start <= day <= end`` compares every row of a key with every
other one of that key.  Here both sides are cut into bins of equal length, and
rows meet only within a bin they share.  So the rows of a busy item are spread
over as many tasks as it has bins, and no row meets others from far-off times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.dates import lit_date

#: An end that no day reaches.
NO_END = dt.date(9999, 12, 31)


def join_overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str],
                     how: str = "inner", bin_days: int = 64) -> DataFrame:
    """Every pair of rows equal in ``on`` whose spans share a day.

    A span names the columns of its first and last day, both included; the two
    may be one column.  A NULL in a key or a span matches nothing, and neither
    does a span that ends before it starts.  With ``how="left"``, rows of
    ``left`` without a match stay, with NULLs; that needs a single day there,
    as only such a row lies in one bin.  Except for ``on``, column names must
    differ between the sides.
    """
    (begins, ends), (starts, stops) = left_span, right_span
    if how not in ("inner", "left") or (how == "left" and begins != ends):
        raise ValueError(f"cannot join {how!r} on {left_span}")
    # Bins are needed only where the left side has days, however long the spans on the right are.
    first, last = left.agg(F.min(begins), F.max(ends)).first()

    def bins(low: Column, high: Column) -> Column:
        number = [F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / bin_days) for day in (low, high)]
        return F.when(low <= high, F.sequence(*number))

    if begins == ends:
        left = left.withColumn("_bin", bins(F.col(begins), F.col(begins))[0])
    else:
        left = left.withColumn("_bin", F.explode(bins(F.col(begins), F.col(ends))))
    reach = bins(F.greatest(starts, lit_date(first or NO_END)), F.least(stops, lit_date(last or NO_END)))
    right = right.where(F.col(starts).isNotNull() & F.col(stops).isNotNull() & (F.col(starts) <= F.col(stops))).withColumn(
        "_other_bin", F.explode(reach)).withColumnsRenamed({key: f"_other_{key}" for key in on})
    shared = (F.col("_bin") == F.col("_other_bin")) & (F.col(begins) <= F.col(stops)) & (F.col(starts) <= F.col(ends))
    for key in on:
        shared &= F.col(key) == F.col(f"_other_{key}")
    if begins != ends:  # two long spans share many bins, and are paired in the first of them
        meet = F.greatest(begins, starts)
        shared &= F.col("_bin") == bins(meet, meet)[0]
    return left.join(right, shared, how).drop("_bin", "_other_bin", *(f"_other_{key}" for key in on))


def validity(versions: DataFrame, on: Sequence[str], since: str, order: Sequence[str], start: str = "valid_from",
             end: str = "valid_to") -> DataFrame:
    """``versions`` with the span in which each is the valid one, for those that ever are.

    On any day the valid version of a key is the one that comes last by
    ``order`` (NULLs first) among those with ``since`` on or before that day.
    A version that is older than one known before never becomes valid.  Spans of
    a key don't overlap, and the last one has no end.  Versions without ``since``
    are left out.
    """
    known = versions.where(F.col(since).isNotNull()).withColumn("_order", F.struct(*order, since))
    by_day = Window.partitionBy(*on).orderBy(since)
    # Among those of one day and before, only the last by ``order`` counts from that day on.
    known = known.withColumn("_best", F.max("_order").over(by_day)).where(F.col("_order") == F.col("_best"))
    known = known.withColumn("_copy", F.row_number().over(Window.partitionBy(*on, "_order").orderBy(since))).where("_copy = 1")
    until = F.coalesce(F.date_sub(F.lead(since).over(by_day), 1), lit_date(NO_END))
    return known.withColumn(start, F.col(since)).withColumn(end, until).drop("_order", "_best", "_copy")


def join_valid(left: DataFrame, versions: DataFrame, on: Sequence[str], day: str, since: str, order: Sequence[str]) -> DataFrame:
    """Each row of ``left`` with the version valid on its ``day``, or with NULLs where none was yet."""
    spans = validity(versions, on, since, order, "_valid_from", "_valid_to")
    return join_overlapping(left, spans, on, (day, day), ("_valid_from", "_valid_to"), "left").drop("_valid_from", "_valid_to")
