"""Text probabilities by deleted interpolation of word n-grams.

Word pairs of a large corpus are mostly distinct, so looking up the count of
every pair of every text would move more data than the texts hold.  Instead
texts are dealt to blocks of about equal size.  A block sends each of its
distinct n-grams once, as a sorted array of hashes cut by range; whoever gathers a
range adds up the counts and answers each block with an array in the same
order.  The block then scores its texts with the counts it asked for.  A word
that is everywhere is sent once by each block, so no range grows hot.

A word's probability mixes its share among the words seen after the one
before, its share of all words, and a uniform share.  The weights depend on
how often the word before was seen.  They are learned by expectation
maximisation on texts set apart, each of whose n-grams is deleted from the
counts while it is predicted.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.hashing import mixed, packed, unpacked, word_hashes
from tillstock.session import work_root

#: Stand for the end of a text, a token of its own, and for what precedes its first word.
_END, _START = np.uint64(1), np.uint64(2)

_SCORES = ("doc_id {id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and pair hash of each token of the texts in turn, and where each text starts."""
    end = np.array([_END])
    parts = [part for text in texts for part in (word_hashes((text or "").encode().lower()), end)]
    words = np.concatenate(parts)
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])[1::2][:-1])).astype(np.int64)
    before = np.concatenate((end, words[:-1]))
    before[starts] = _START
    return words, mixed(before * np.uint64(0x9E3779B97F4A7C15) + words), starts


def _weights(tokens: pd.DataFrame, uniform: float, steps: int = 60) -> dict[int, np.ndarray]:
    """Mixture weights of pair, word and uniform shares for each bucket of contexts."""
    learned = {}
    for bucket, rows in tokens.groupby("bucket"):
        shares = np.column_stack((np.where(rows["pair"] > 0, 0.0, 2.0 ** (rows["pair"] / 4)),
                                  np.where(rows["word"] > 0, 0.0, 2.0 ** (rows["word"] / 4)), np.full(len(rows), uniform)))
        times, mix = rows["times"].to_numpy(dtype=float), np.full(3, 1 / 3)
        for _ in range(steps):
            part = shares * mix
            mix = (part / part.sum(1, keepdims=True) * times[:, None]).sum(0) / times.sum()
        mix[2] = max(mix[2], 1e-6)
        learned[int(bucket)] = mix / mix.sum()
    return learned


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(context + 1.0)).astype(np.int64)


def score_texts(docs: DataFrame, block_chars: int = 12_000_000, smoothing: float = 0.1) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (doc_id, text), one row for each.

    Texts are in lower case (A-Z); tokens are runs without white space, and one
    end for each text.  Counts are learned from the texts whose doc_id, as
    text, has a crc32 not divisible by ten; the others are held out.
    ``base_score`` is that of a unigram model with ``smoothing`` added to each
    count; ``score`` that of the interpolated model.  A NULL text is empty and
    has only its end.  A NULL doc_id is learned from.  Repeated rows count each
    time.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    each = max(1, -(-chars // (10 * block_chars)))  # blocks for each remainder
    bits = max(3, (10 * each - 1).bit_length())
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(1))
    blocks = docs.select("doc_id", "text", (fold * each + F.pmod(F.xxhash64("doc_id", "text"), F.lit(each))).alias("block"))

    def ask(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        words, pairs, _ = _grams(texts["text"])
        rows = []
        for kind, grams in enumerate((words, pairs)):
            grams, times = np.unique(grams, return_counts=True)
            cuts = np.searchsorted(grams, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            for part, (keys, counts) in enumerate(zip(np.split(grams, cuts), np.split(times, cuts), strict=True)):
                steps = np.diff(keys, prepend=np.uint64(0))
                rows.append((key[0], kind, part, packed(steps), packed(counts if key[0] >= each else np.zeros_like(counts))))
        return pd.DataFrame(rows, columns=["block", "kind", "part", "grams", "times"])

    def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        grams = [np.cumsum(unpacked(g), dtype=np.uint64) for g in asked["grams"]]
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate([unpacked(t) for t in asked["times"]]))
        found = np.split(totals[which], np.cumsum([len(g) for g in grams])[:-1])
        rows = pd.DataFrame({"block": asked["block"], "kind": key[0], "part": key[1], "totals": [packed(f) for f in found]})
        rows["tokens"], rows["types"] = 0, 0
        rows.loc[0, ["tokens", "types"]] = int(totals.sum()), int((totals > 0).sum())
        return rows

    folder = f"{work_root(spark)}/ngrams-{uuid.uuid4().hex}"
    blocks.groupBy("block").applyInPandas(ask, "block long, kind int, part int, grams binary, times binary").groupBy(
        "kind", "part").applyInPandas(answer, "block long, kind int, part int, totals binary, tokens long, types long").write.parquet(folder)
    answers = spark.read.parquet(folder)
    tokens, types = answers.where("kind = 0").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = tokens or 0, types or 0
    uniform = 1 / (types + 1)

    def counts(texts: pd.DataFrame, answers: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Count of each token, of its pair and of the word before it, and where each text starts."""
        words, pairs, starts = _grams(texts["text"])
        answers = answers.sort_values(["kind", "part"])
        word, pair = (np.concatenate([unpacked(t) for t in answers["totals"][answers["kind"] == kind]])[
            np.unique(grams, return_inverse=True)[1]].astype(float) for kind, grams in enumerate((words, pairs)))
        context = np.concatenate((word[-1:], word[:-1]))
        context[starts] = word[-1]  # as many texts start as end
        return word, pair, context, starts

    def tune(_: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame(columns=["bucket", "pair", "word", "times"])
        word, pair, context, _ = (c - 1 for c in counts(texts, answers))
        shares = (np.where(pair > 0, pair, 0) / np.maximum(context, 1), word / max(1, tokens - 1))
        # Quarters of a power of two; 1 stands for a share of zero.
        steps = [np.where(s > 0, np.round(4 * np.log2(np.maximum(s, 1e-30))), 1).astype(np.int64) for s in shares]
        found, times = np.unique(np.column_stack((_bucket(context), *steps)), axis=0, return_counts=True)
        return pd.DataFrame(found, columns=["bucket", "pair", "word"]).assign(times=times)

    set_apart = F.floor(F.col("block") / each) == 1
    histogram = blocks.where(set_apart).groupBy("block").cogroup(answers.where(set_apart).groupBy("block")).applyInPandas(
        tune, "bucket long, pair long, word long, times long").groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times"))
    mixes = _weights(histogram.toPandas(), uniform)  # the steps bound its rows, not the corpus
    table = np.array([mixes.get(b, mixes.get(max(mixes, default=0), np.array([0.4, 0.5, 0.1]))) for b in range(65)])

    def score(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame(columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        word, pair, context, starts = counts(texts, answers)
        mix = table[_bucket(context)]
        mixed_share = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(1, tokens) + mix[:, 2] * uniform
        base = (word + smoothing) / (tokens + smoothing * (types + 1))

        def each_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pd.DataFrame({
            "doc_id": texts["doc_id"], "held_out": key[0] < each, "n_tokens": np.diff(starts, append=len(word)),
            "n_known": each_text((word > 0).astype(np.int64)), "train_tokens": tokens,
            "base_score": each_text(np.log10(base)), "score": each_text(np.log10(mixed_share))})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, _SCORES.format(id=docs.schema["doc_id"].dataType.simpleString()))
