"""Rows whose value is not in a list, by SQL's rule for NULLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(rows: DataFrame, column: str, values: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``rows`` whose ``column`` is NOT IN the only other column of ``values``.

    As in SQL, an unknown answer drops the row: nothing stays when the list
    holds a NULL, and a row with a NULL stays only when the list is empty.
    With ``within`` (columns of both sides, such as the company) each row is
    held against the part of the list with the same values there.

    Spark runs NOT IN as a comparison of every row with every value.  Here an
    anti join on equality finds the values that are there, and two facts about
    each list settle the rest.
    """
    (name,) = (c for c in values.columns if c not in within)
    listed = values.select(*within, F.col(name).alias("_listed"))
    clear = rows.join(listed.where("_listed IS NOT NULL").withColumnsRenamed({k: f"_{k}" for k in within}).distinct(),
                      [F.col(column) == F.col("_listed"), *(F.col(k).eqNullSafe(F.col(f"_{k}")) for k in within)], "left_anti")
    if not within:
        size, nulls = listed.agg(F.count("*"), F.count_if(F.col("_listed").isNull())).first()
        return clear if not size else clear.where(F.lit(not nulls) & F.col(column).isNotNull())
    facts = listed.groupBy(*(F.col(k).alias(f"_{k}") for k in within)).agg(F.bool_or(F.col("_listed").isNull()).alias("_null"))
    judged = clear.join(facts, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in within], "left")
    return judged.where(F.col("_null").isNull() | (~F.col("_null") & F.col(column).isNotNull())).select(*rows.columns)
