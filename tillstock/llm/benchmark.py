"""Benchmark passages in texts, found with one Aho-Corasick automaton.

Questions and answers are normalised to their words and cut into windows of
consecutive words, and all windows go into one automaton.  A text is
normalised the same way, byte for byte, and scanned once; places are mapped
back to the text as it was.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.rows import in_parts

#: Byte for byte: A-Z lower-cased, digits and bytes outside ASCII kept, the rest blank.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    # Latin-1 maps bytes to characters one to one.
    return f" {b' '.join(words).decode('latin-1')} "


def _automaton(items: list[tuple[str, str]], width: int) -> ahocorasick.Automaton:
    windows: dict[tuple[str, int], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = normal_words(text)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            part = words[at:at + width]
            windows[_joined(part), len(part)].add(item_id)
    automaton = ahocorasick.Automaton()
    for (window, length), ids in windows.items():
        automaton.add_word(window, (length, ids))
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple:
    """n_words, n_hit, items, and the hit passages as starts and ends in code points."""
    words = normal_words(text)
    joined = _joined(words)
    hits = list(automaton.iter(joined)) if words and len(automaton) else []
    if not hits:
        return len(words), 0, [], [], []
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), dtype=np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in hits])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, last - [length for _, (length, _) in hits], 1)
    np.add.at(edges, last, -1)
    hit = np.cumsum(edges[:-1]) > 0
    change = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    raw = text.encode()
    word = np.frombuffer(raw.translate(_NORMAL), dtype=np.uint8) != 32
    bounds = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).astype(np.int8)))
    points = np.concatenate(([0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)))
    starts, ends = points[bounds[0::2][change[0::2]]], points[bounds[1::2][change[1::2] - 1]]
    return len(words), int(hit.sum()), sorted({i for _, (_, ids) in hits for i in ids}), starts.tolist(), ends.tolist()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 13, min_share: float = 0.05,
                   max_benchmark_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``; every other column stays.

    Its fields: n_words; n_hit, the words inside any occurrence of a window of
    ``width`` words of an item (an item of fewer words is one window); items,
    the ids of those items as sorted strings; starts and ends of the hit
    passages in code points, end exclusive; and contaminated, whether hit words
    make up ``min_share`` of the text or more.  NULL and empty texts and items
    have no words; items without an id are left out.

    ``benchmark`` (item_id, text) is a stated test set, which every worker
    holds whole.  One beyond ``max_benchmark_chars`` is refused: pass it in
    parts.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > max_benchmark_chars:
        raise ValueError(f"the benchmark has {chars} characters, over {max_benchmark_chars}; pass it in parts")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    @F.pandas_udf("n_words long, n_hit long, items array<string>, starts array<long>, ends array<long>, contaminated boolean")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(shared.value, width)
        for texts in in_parts(batches):
            found = pd.DataFrame([_scan(automaton, text) for text in texts],
                                 columns=["n_words", "n_hit", "items", "starts", "ends"])
            found["contaminated"] = (found["n_hit"] > 0) & (found["n_hit"] >= min_share * found["n_words"] - 1e-9)
            yield found

    return docs.withColumn("benchmark_hits", scan("text"))

