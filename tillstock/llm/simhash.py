"""Near duplicates by SimHash, joined through segment bit counts.

A fingerprint's segments are pairs of bits, and its embedding holds each
segment's number of set bits.  The Manhattan distance between two embeddings
is never above the number of bits in which the fingerprints differ, so it
bounds the join from below.  The embedding is kept as one long with each pair's
set bits moved to its right: the Manhattan distance is then the number of bits
in which two of these longs differ.

The grid: the segments are dealt to ``distance + 4`` groups.  Fingerprints
within the distance differ in at most ``distance`` groups and so agree in
four whole groups; each choice of four groups is one band, and the counts in
it name a cell.  Only members of one cell are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.components import connected_components
from tillstock.llm.rows import in_parts, text_key
from tillstock.session import work_root

_SEED = 42
_LOW_BITS = 0x5555555555555555


def simhash(text: str | None, width: int) -> int:
    """The fingerprint of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), _SEED) for s in shingles], dtype="<u8")
    counts = sum(np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                 for at in range(0, len(hashes), 65_536))
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id, text_key and fingerprint (long) of each row of ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_parts(batches):
            yield pd.Series([simhash(text, width) for text in texts], dtype="int64")

    return docs.select("doc_id", text_key().alias("text_key"), of("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _cells(counts: str, distance: int) -> Column:
    """The cell of the embedding ``counts`` in every band."""
    groups = distance + 4
    masks = [sum(3 << (2 * segment) for segment in range(32) if segment % groups == group) for group in range(groups)]
    return F.array(*(F.struct(F.lit(band).alias("band"), F.col(counts).bitwiseAND(F.lit(_signed(sum(four)))).alias("cell"))
                     for band, four in enumerate(combinations(masks, 4))))


def _near(a: str, b: str, distance: int) -> Column:
    """The Manhattan bound first, then the exact number of differing bits."""
    def apart(column: str) -> Column:
        return F.bit_count(F.col(f"{a}.{column}").bitwiseXOR(F.col(f"{b}.{column}")))

    return (apart("counts") <= distance) & (apart("fingerprint") <= distance)


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(fingerprint, component) of distinct fingerprints reachable in steps of at most ``distance`` bits.

    A first pass links neighbours in each cell's order, which joins most of a
    large group of near copies without comparing all its pairs.  A second pass
    compares what is still apart: in each cell, the members outside its largest
    component with all others, which leaves no link out.
    """
    low = F.lit(_LOW_BITS)
    right = F.shiftrightunsigned("fingerprint", 1)
    one, two = F.col("fingerprint").bitwiseOR(right).bitwiseAND(low), F.col("fingerprint").bitwiseAND(right).bitwiseAND(low)
    nodes = prints.select("fingerprint").distinct().withColumn("counts", one.bitwiseOR(F.shiftleft(two, 1)))
    # Each row becomes one for every band, so few bytes must not mean few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    member = F.struct("fingerprint", "counts")
    celled = nodes.repartition(tasks, "fingerprint").select(member.alias("x"), F.explode(_cells("counts", distance)).alias("at")).select("x", "at.*")
    before = F.lag("x").over(Window.partitionBy("band", "cell").orderBy("x.counts", "x.fingerprint"))
    chained = celled.withColumn("y", before).where(_near("x", "y", distance)).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    first = connected_components(chained)

    sizes = first.groupBy("component").agg(F.count("*").alias("size"))
    grouped = nodes.join(first.join(sizes, "component").withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        F.struct("fingerprint", "counts", F.coalesce("component", "fingerprint").alias("component"),
                 F.coalesce("size", F.lit(1)).alias("size")).alias("x")).repartition(tasks, "x").checkpoint()
    celled = grouped.select("x", F.explode(_cells("x.counts", distance)).alias("at")).select("x", "at.*")
    largest = F.struct("x.size", "x.component")
    mixed = celled.groupBy("band", "cell").agg(F.max(largest).alias("most"), F.min(largest).alias("least")).where(
        "most.component <> least.component").select("band", "cell", F.col("most.component").alias("main"))
    crowd = celled.join(mixed, ["band", "cell"])
    minor = crowd.where("x.component <> main").select("band", "cell", F.col("x").alias("y"))
    apart = crowd.join(minor, ["band", "cell"]).where(
        (F.col("x.component") != F.col("y.component")) & _near("x", "y", distance))
    across = connected_components(apart.select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct())
    return grouped.select("x.fingerprint", F.col("x.component").alias("node")).join(across, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))


def near_duplicate_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The group of near duplicates of each row of ``docs`` (doc_id, text), one row for each.

    Columns: doc_id, text_key (see ``text_key``), fingerprint, group, and
    component_id, the smallest doc_id that can be reached from the row in steps
    of at most ``distance`` differing bits, its own included.  Texts without
    words, NULL ones too, have fingerprint 0 and are linked like any other.
    Rows with equal fingerprints are compared once, however many they are.  A
    NULL doc_id never names a group; one with no other has no component_id.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, width).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        link_fingerprints(prints, distance), "fingerprint")
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    members = classes.join(names, "component").select("fingerprint", F.col("component").alias("group"), "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id."""
    first = near_duplicate_groups(docs, width, distance).groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select(
        F.col("first.text_key").alias("__text_key"))
    return docs.withColumn("__text_key", text_key()).join(first, "__text_key", "left_semi").dropDuplicates(
        ["__text_key"]).select(*docs.columns)
