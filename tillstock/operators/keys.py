"""Surrogate keys (assign_surrogate_keys).

Parquet tables have no identity columns and monotonically_increasing_id
changes with partitioning, so keys are ranks in one total order: by the hash of
the member's key, then by a given order.  They are computed in parallel.  A
bucket is a range of hashes, members are ranked within it, and each bucket gets
an offset from the running total of bucket sizes.  Ranges keep the order, so the
numbers do not depend on how many buckets or partitions there are.  Only the
bucket sizes (one row per bucket) meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 4096


def assign_surrogate_keys(df: DataFrame, key_name: str, order: Sequence[Column],
                          hash_cols: Sequence[str], start: Column | int = 0,
                          bucket_bits: int = 10) -> DataFrame:
    """Add ``key_name`` = start + 1, start + 2, ... to every row of ``df``.

    ``hash_cols`` and then ``order`` must be a total order over the rows for
    the result to repeat exactly on a rerun.  ``start`` is the largest key
    already in use (a literal or a one-value column).  ``bucket_bits`` only
    sets how finely the work is split.
    """
    if not 0 < 1 << bucket_bits <= MAX_BUCKETS:
        raise ValueError(f"at most {MAX_BUCKETS} buckets")
    tagged = df.withColumn("_hash", F.xxhash64(*[F.col(c) for c in hash_cols])).withColumn(
        "_bucket", F.shiftright("_hash", 64 - bucket_bits))
    ranked = tagged.withColumn(
        "_in_bucket", F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *order)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_name, (start_col + F.col("_offset") + F.col("_in_bucket")).cast("long"))
        .drop("_hash", "_bucket", "_in_bucket", "_offset")
    )
