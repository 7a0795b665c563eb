"""Quality rules: fixed rules on counts, and a model trained on labelled texts.

The model is a logistic regression over hashed words and character 3-grams.
Each feature is scaled by how much more often it occurs in good texts than in
bad ones, so that a few telling words weigh more than many ordinary ones.  The
score is calibrated to a probability on labelled texts left out of training,
and held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.hashing import window_hashes, word_hashes
from tillstock.llm.rows import in_parts

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\r\x0b\x0c"

#: Hashed words come first, then hashed character 3-grams.
WORD_BITS, CHARACTER_BITS = 14, 12
FEATURES = (1 << WORD_BITS) + (1 << CHARACTER_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the line that turns scores into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -30, 30)))


def text_counts(text: str | None, hashes: np.ndarray, window: int = 8) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows.

    ``hashes`` are those of the text's words in lower case.
    """
    text = text or ""
    data = text.encode()
    characters = len(text) - (len(data) - len(data.translate(None, _BLANKS)))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(_repeats(window_hashes(hashes, window))):  # else there are none in any case
        windows = window_hashes(word_hashes(data), window)
        starts = np.flatnonzero(np.isin(windows, _repeats(windows)))
        if len(starts):
            repeated = int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())
    return len(hashes), characters, symbols, len(lines) - len(set(lines)), repeated


def _repeats(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[1:][values[1:] == values[:-1]]


def text_features(data: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the features of a text in lower case: damped counts, at length one."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16 if len(codes) > 2 else codes[:0]
    words = np.bincount((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=1 << WORD_BITS)
    characters = np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - CHARACTER_BITS), minlength=1 << CHARACTER_BITS)
    counts = np.concatenate((words, characters))
    which = np.flatnonzero(counts)
    values = np.log1p(counts[which]) * np.where(which < 1 << WORD_BITS, 1.0, 0.5)
    return which, (values / max(1.0, float(np.linalg.norm(values)))).astype(np.float32)


def _descend(features: np.ndarray, good: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; both classes weigh the same."""
    weigh = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())).astype(np.float32)
    weights = ahead = np.zeros(features.shape[1], dtype=np.float32)
    for step in range(steps):
        error = weigh * (1 / (1 + np.exp(-(features @ ahead))) - good)
        new = ahead - 4 / (1 + 4 * penalty) * (error @ features + penalty * ahead)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def fit(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> QualityModel:
    """Train on four texts in five and calibrate on the rest; texts come in random order."""
    held = np.arange(len(good)) % 5 == 0
    found = [np.bincount(np.concatenate([texts[i][0] for i in np.flatnonzero(~held & (good == side))]), minlength=FEATURES) + 1.0
             for side in (True, False)]
    ratio = np.log(found[0] / ((~held & good).sum() + 2)) - np.log(found[1] / ((~held & ~good).sum() + 2))
    telling = np.flatnonzero(np.abs(ratio) > 1)
    place = np.full(FEATURES, len(telling))
    place[telling] = np.arange(len(telling))
    features = np.zeros((len(good), len(telling) + 1), dtype=np.float32)
    for row, (which, values) in zip(features, texts, strict=True):
        row[place[which]] = values
    features = features[:, :-1] * ratio[telling].astype(np.float32)
    learned = _descend(features[~held], good[~held], penalty, steps)
    scores = features[held] @ learned
    spread = float(scores.std()) or 1.0
    line = np.column_stack(((scores - scores.mean()) / spread, np.ones(len(scores))))
    slope, offset = _descend(line.astype(np.float32), good[held], 1e-2, steps)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[telling] = learned * ratio[telling]
    return QualityModel(weights, float(slope) / spread, float(offset - slope * scores.mean() / spread))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 3000) -> QualityModel | None:
    """A model from texts labelled good (quality 1, toxic 0) or bad.

    Of each class the ``max_labelled / 2`` labels with the smallest hash are
    used, so what reaches the driver is bounded.  Labels with a NULL and
    conflicting labels of one doc_id are left out.  None when a class has
    fewer than ten texts.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    clear = labels.select("doc_id", good.alias("good")).dropna().groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max("good").alias("most")).where("good = most")
    chosen = [clear.where(F.col("good") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2).select("doc_id", "good")
              for side in (True, False)]

    @F.pandas_udf("which binary, weight binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            found = (text_features(data, word_hashes(data)) for data in ((text or "").encode().lower() for text in texts))
            yield pd.DataFrame([(which.astype("<u2").tobytes(), values.astype("<f2").tobytes()) for which, values in found],
                               columns=["which", "weight"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(
        "doc_id", "good", features("text").alias("f")).groupBy("doc_id", "good").agg(F.min("f").alias("f")).orderBy(
        F.xxhash64("doc_id"), "doc_id").collect()
    good = np.array([row.good for row in rows], dtype=bool)
    if min(good.sum(), (~good).sum()) < 10:
        return None
    return fit([(np.frombuffer(row.f.which, "<u2").astype(np.int64), np.frombuffer(row.f.weight, "<f2").astype(np.float32))
                for row in rows], good)


def judge(docs: DataFrame, model: QualityModel | None, min_words: int = 20, max_repeated: int = 30,
          threshold: float = 0.4) -> DataFrame:
    """``docs`` with a column ``quality`` of counts and verdict; every other column stays.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than ``min_words`` words, or over ``max_repeated``
    percent of them in repeated windows), good_probability, and kept: not
    base_failed, and a probability of at least ``threshold``.  A NULL text
    counts as empty, and fails.  Without a model only the rules decide.
    """
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    @F.pandas_udf(f"{fields}, base_failed boolean, good_probability double, kept boolean")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            counts, scores = [], []
            for text in texts:  # one at a time: the features of a whole batch would take many times its texts
                data = (text or "").encode().lower()
                words = word_hashes(data)
                counts.append(text_counts(text, words))
                if model:
                    which, values = text_features(data, words)
                    scores.append(float(values @ model.weights[which]))
            rows = pd.DataFrame(counts, columns=[field.split()[0] for field in fields.split(", ")])
            rows["base_failed"] = (rows["n_words"] < min_words) | (100 * rows["n_repeat_words"] > max_repeated * rows["n_words"])
            rows["good_probability"] = model.probability(np.array(scores)) if model else 1.0
            rows["kept"] = ~rows["base_failed"] & (rows["good_probability"] >= threshold)
            yield rows

    return docs.withColumn("quality", verdict("text"))
