"""The documents that match each search item best, by the words they share.

There are far fewer items than documents, so the search runs in reverse: the items'
words make an index that every task holds, and the documents stream through it.
Each document adds to the scores of the items that have its words, and each task
keeps only the best few documents of each item.

A word counts more the fewer documents hold it, and the more often it stands in a
document, given the document's length.  Scores are whole numbers, so they do not
depend on the order in which they are added up.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.benchmark import normal_words
from tillstock.llm.rows import first_rows
from tillstock.session import work_root

#: Scores are worked out for so many pairs of document and item at a time.
_CELLS = 4_000_000


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Columns: item_id, rank (from 1), doc_id and score.  Documents that share no
    word with an item are not listed; equal scores go by the smaller doc_id.
    NULL and empty texts have no words.  Items without an id are left out; rows
    with the same item_id are one item with the words of all its different
    texts.  Repeated documents are ranked each on their own.  Other columns are
    not read.

    Tasks hold the items' words, in blocks of about ``block_chars`` characters;
    the documents are read once for each block.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    return reduce(DataFrame.union, (_rank(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
                                    for block in range(blocks)))


def _rank(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    words: dict = {}
    for item_id, text in items.collect():  # one block
        words.setdefault(item_id, Counter()).update(normal_words(text))
    places = {word: place for place, word in enumerate(sorted(set().union(*words.values())))}
    shared = spark.sparkContext.broadcast(places)
    doc_kind, item_kind = (table.schema[name].dataType.simpleString() for table, name in ((docs, "doc_id"), (items, "item_id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in batches:
            found = []
            for text in batch["text"]:
                listed = normal_words(text.as_py())
                held = Counter(place for place in map(find, listed) if place is not None)
                found.append((len(listed), list(held), list(held.values())))
            sizes, held, times = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                "words": pa.array(held, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    folder = f"{work_root(spark)}/word-counts-{uuid.uuid4().hex}"
    docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_kind}, n_words long, words array<int>, times array<int>").write.parquet(folder)
    counted = spark.read.parquet(folder)
    texts, length = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())  # the items' words

    # The items of each word one after the other, with what an occurrence there weighs.
    names = list(words)
    weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * holding.get(place, 0) + 1))) for place in range(len(places))]
    postings = sorted((places[word], item, times) for item, name in enumerate(names) for word, times in words[name].items())
    word, item, times = np.array(postings, dtype=np.int64).reshape(-1, 3).T
    index = spark.sparkContext.broadcast((np.searchsorted(word, np.arange(len(places) + 1)), item, times, np.array(weights, dtype=np.int64)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, item, times, weights = index.value
        best, least = None, np.ones(len(names))  # the lowest score that can still enter an item's list
        for batch in batches:
            step = max(1, _CELLS // max(1, len(names)))
            for low in range(0, len(batch), step):
                scores = _scores(batch.slice(low, step), starts, item, times, weights, len(names), texts, length)
                doc, which = np.nonzero(scores >= least)
                if len(doc):
                    new = pa.table({"item": which, "score": scores[doc, which].astype(np.int64), "doc_id": batch["doc_id"].take(doc + low)})
                    best = first_rows(pa.concat_tables([best, new] if best else [new]), "item", [("score", "descending"), ("doc_id", "ascending")], k)
                    listed = best["item"].to_numpy()
                    last = np.flatnonzero(np.bincount(listed, minlength=len(names)) == k)
                    least[last] = best["score"].to_numpy()[np.searchsorted(listed, last, side="right") - 1]
        if best:
            yield from best.to_batches()

    found = counted.where("size(words) > 0").mapInArrow(visit, f"item long, score long, doc_id {doc_kind}")
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {item_kind}")
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _scores(batch: pa.RecordBatch, starts: np.ndarray, item: np.ndarray, times: np.ndarray, weights: np.ndarray, items: int,
            texts: int, length: int) -> np.ndarray:
    """The score of each document of the batch for each item, in whole numbers far below 2**53."""
    sizes = np.diff(batch["words"].offsets.to_numpy())
    doc, word = np.repeat(np.arange(len(batch)), sizes), batch["words"].flatten().to_numpy()
    often = batch["times"].flatten().to_numpy().astype(np.int64)
    longer = 100 - 75 + 75 * batch["n_words"].to_numpy() * texts // length
    worth = weights[word] * (1_000_000_000 * often // (1000 * often + 8 * longer[doc]))
    count = starts[word + 1] - starts[word]
    each = np.repeat(np.arange(len(word)), count)
    posting = np.arange(len(each)) + np.repeat(starts[word] - np.cumsum(count) + count, count)
    cells = doc[each] * items + item[posting]
    return np.bincount(cells, weights=worth[each] * times[posting], minlength=len(batch) * items).reshape(len(batch), items)
