"""Byte-level BPE tokens of whole texts, and back.

A text longer than a leaf is halved until its parts are leaves.  The parts are
encoded on their own and joined pairwise up the tree.  Only tokens near a join
can be wrong: the split pattern never matches across the place where a
character other than white space is followed by a space or newline, so tokens
on the far side of such a place are the same whatever stands beyond it.  A
join looks for that place on both sides in windows that double until they
find it or hold the whole half, and encodes only what lies between again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.rows import in_parts

#: How texts are split before merging; each match is encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_EDGE = re.compile(r"\S(?=[ \n])")


class Tokenizer:
    """A rank file's encoding, with long texts encoded as a tree."""

    def __init__(self, ranks: bytes, leaf: int = 1024) -> None:
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        return self._part(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, concatenated up the same kind of tree."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _part(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self.leaf:
            return self.encoding.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = self._part(text, low, middle), self._part(text, middle, high)
        start, end = self._last_edge(text, low, middle), self._first_edge(text, middle, high)
        if start == low and end == high:
            return self.encoding.encode_ordinary(text[low:high])
        # What each half holds between its edge and the join is encoded as the
        # half saw it, to know how many of its tokens give way.
        stale_left = len(self.encoding.encode_ordinary(text[start:middle])) if start > low else len(left)
        stale_right = len(self.encoding.encode_ordinary(text[middle:end])) if end < high else len(right)
        return left[:len(left) - stale_left] + self.encoding.encode_ordinary(text[start:end]) + right[stale_right:]

    @staticmethod
    def _last_edge(text: str, low: int, middle: int) -> int:
        """The last safe place before the join, or ``low``."""
        width = 64
        while True:
            start = max(low, middle - width)
            edges = [m.end() for m in _EDGE.finditer(text, start, middle)]
            if edges or start == low:
                return edges[-1] if edges else low
            width *= 2

    @staticmethod
    def _first_edge(text: str, middle: int, high: int) -> int:
        """The first safe place after the join, or ``high``."""
        found = _EDGE.search(text, middle, high)
        return found.end() if found else high


def _tokenizer(docs: DataFrame, ranks_path: str):
    """The rank file, read once and sent to every executor; it has a fixed size."""
    with open(ranks_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", output: str = "tokens") -> DataFrame:
    """``docs`` with the tokens of ``text`` as packed little-endian unsigned 32-bit ids.

    This is the form in which token shards are stored; the number of tokens is
    a quarter of its length.  NULL and empty texts give no tokens.  A column
    already named ``output`` is replaced; all other columns stay.
    """
    ranks = _tokenizer(docs, ranks_path)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(ranks.value)
        for texts in in_parts(batches):
            yield pd.Series([np.array(tokenizer.encode(t or ""), dtype="<u4").tobytes() for t in texts], dtype=object)

    return docs.withColumn(output, encode(F.col(text)))


def encode_checked(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``tokens`` as of ``encode_texts``, and ``round_trip``: whether they decode to the text's bytes."""
    ranks = _tokenizer(docs, ranks_path)

    @F.pandas_udf("tokens binary, round_trip boolean")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks.value)
        for texts in in_parts(batches):
            ids = [tokenizer.encode(t or "") for t in texts]
            same = [tokenizer.decode(i) == (t or "").encode() for i, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"tokens": [np.array(i, dtype="<u4").tobytes() for i in ids], "round_trip": same})

    return docs.withColumn("tokens", both("text")).withColumns({"round_trip": F.col("tokens.round_trip"), "tokens": F.col("tokens.tokens")})


def decode_tokens(docs: DataFrame, ranks_path: str, tokens: str = "tokens", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ``tokens`` stand for; NULL tokens give none."""
    ranks = _tokenizer(docs, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(ranks.value)
        for packed in in_parts(batches):
            yield pd.Series([tokenizer.decode(np.frombuffer(p or b"", dtype="<u4").tolist()) for p in packed], dtype=object)

    return docs.withColumn(output, decode(F.col(tokens)))
