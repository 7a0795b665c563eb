"""Current rows of a versioned extract (window_latest, window_dedupe).

A source record may land many times: as exact repeats, at a higher version,
or as a stale copy of an older version after a newer one.  Its current state
is the row with the highest version, then the latest landing time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "system_row_version"
LANDED = "extracted_at"


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "_rank") -> DataFrame:
    """Keep the first row of each key group by ``order``.

    ``row_number() == 1`` lets Spark add a partial group limit before the
    shuffle, so repeated rows of a hot key are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def latest_order(version: str = VERSION, landed: str = LANDED) -> list[Column]:
    return [F.col(version).desc_nulls_last(), F.col(landed).desc_nulls_last()]


def current_rows(df: DataFrame, keys: Sequence[str], version: str = VERSION,
                 landed: str = LANDED, ties: Sequence[str] = ()) -> DataFrame:
    """Per key, the row with the highest version, then the latest landing, then the largest ``ties``.

    NULL key parts group together, as in a SQL PARTITION BY.  Rows are dealt by
    key before they are sorted, as whole extracts would outgrow a task's memory.
    """
    return top_per_group(df.repartition(*keys), keys, [*latest_order(version, landed), *(F.col(c).desc_nulls_last() for c in ties)])


def current_rows_with_ties(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``current_rows``, but rows that tie all stay, for a later choice between them."""
    w = Window.partitionBy(*keys).orderBy(*latest_order())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")
