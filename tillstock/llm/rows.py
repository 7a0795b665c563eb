"""Naming and picking rows of tables whose ids can repeat or be missing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key() -> Column:
    """One value for each pair of doc_id and text."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit(""))))


def in_parts(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """Spark's batches in smaller parts, so that a worker never holds the results of ten thousand texts.

    Workers live on for later jobs, so what Arrow kept of a batch is given back.
    """
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.iloc[low:low + rows].copy()  # a view would keep the whole batch while the next is read
        del batch
        pa.default_memory_pool().release_unused()


def first_rows(table: pa.Table, key: str, order: list[tuple[str, str]], k: int) -> pa.Table:
    """The first ``k`` rows of each ``key``, a column without NULLs, in the given order; NULLs come first."""
    table = table.take(pc.sort_indices(table, [(key, "ascending"), *order], null_placement="at_start")).combine_chunks()
    if len(table) <= 1:
        return table
    keys = table[key].combine_chunks()
    starts = np.flatnonzero(np.concatenate(([True], pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))))
    return table.filter(pa.array(np.arange(len(table)) - np.repeat(starts, np.diff(starts, append=len(table))) < k))
