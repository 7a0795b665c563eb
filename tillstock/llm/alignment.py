"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into byte ranges.  Two ranges overlap where the later
one starts inside the other, so an as-of merge of the token starts, made in both
directions, finds all overlaps.  Where tokens of both sides start together, a new
group begins: the tokens of a group cover the same bytes on both sides.

How often two token ids are linked in the whole corpus tells good matches from
chance ones.  Each task adds up the links of a block of texts.  The sums of all
blocks are added up per pair of ids, and each block gets back the totals of the
pairs it has.  So a pair that is everywhere moves once for each block, however
often it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.bpe import SPLIT
from tillstock.llm.hashing import packed, unpacked
from tillstock.session import work_root

_COUNTS = ("n_left", "n_right", "n_groups", "n_links")

#: Texts are aligned in portions of so many characters.
_PORTION = 500_000

#: What encodes texts, the bytes of each token id, and their numbers.
Encoder = tuple[Callable[[list[str]], list[list[int]]], np.ndarray, np.ndarray]


def _rank_encoder(data: bytes) -> tuple[Callable, np.ndarray]:
    """A rank file's encoder, which gets a space and the text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = np.full(max(ranks.values()) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts], tokens


def _piece_encoder(data: bytes) -> tuple[Callable, np.ndarray]:
    """A sentencepiece model's encoder, which puts a space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    tokens = np.full(model.get_piece_size(), b"", dtype=object)
    for number in range(len(tokens)):
        piece = model.id_to_piece(number)
        tokens[number] = bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
    return lambda texts: model.encode(texts, num_threads=1), tokens


def _encoder(name: str, data: bytes) -> Encoder:
    encode, tokens = (_rank_encoder if name.endswith(".tiktoken") else _piece_encoder)(data)
    return encode, tokens, np.array([len(token) for token in tokens])


def overlaps(left: np.ndarray, right: np.ndarray, left_text: np.ndarray, right_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens as places on both sides, and which of them begin a group.

    ``left`` and ``right`` are the token starts in rising order, counted on from
    text to text; the others name each token's text.
    """
    sides = [pd.DataFrame({"start": start, "text": text, "place": np.arange(len(start)), "from": start})
             for start, text in ((left, left_text), (right, right_text))]
    over = [pd.merge_asof(one[["start", "text", "place"]], other, on="start", by="text", suffixes=("", "_other"))
            for one, other in (sides, sides[::-1])]
    together = (over[0]["start"] == over[0]["from"]).to_numpy()
    inside = (over[1]["start"] != over[1]["from"]).to_numpy()  # those that start together were found before
    return (np.concatenate((over[0]["place"], over[1]["place_other"][inside])),
            np.concatenate((over[0]["place_other"], over[1]["place"][inside])),
            np.concatenate((together, np.zeros(inside.sum(), dtype=bool))))


def _align(texts: list[str], sides: tuple[Encoder, Encoder], shown: np.ndarray) -> tuple[pd.DataFrame, list[tuple[np.ndarray, np.ndarray]]]:
    """Of each text the counts and the digest of its groups, and its pairs of ids with how often they are linked."""
    wanted = [f" {text}".encode() if text else b"" for text in texts]
    found, whole = [], np.array([bool(text) for text in texts])
    for encode, tokens, lengths in sides:
        ids = encode(texts)
        named = np.repeat(np.arange(len(texts)), [len(x) for x in ids])
        ids = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=len(named))
        found.append((ids, named, lengths[ids]))
        joined = b"".join(tokens[ids].tolist())
        ends = np.cumsum(np.bincount(named, weights=lengths[ids], minlength=len(texts)).astype(np.int64)).tolist()
        whole &= [joined[low:high] == text for low, high, text in zip([0, *ends], ends, wanted, strict=False)]
    if not whole.all():
        found = [tuple(column[whole[named]] for column in (ids, named, sizes)) for ids, named, sizes in found]
    (left_ids, left_text, left_size), (right_ids, right_text, right_size) = found
    left, right, first = overlaps(np.cumsum(left_size) - left_size, np.cumsum(right_size) - right_size, left_text, right_text)
    text = left_text[left]
    counts = pd.DataFrame({name: np.bincount(which, minlength=len(texts))
                           for name, which in zip(_COUNTS, (left_text, right_text, text[first], text), strict=True)})

    # The tokens of each group in turn, left ones first, each with the sign that follows it.
    opens = [np.zeros(len(ids) + 1, dtype=np.int64) for ids in (left_ids, right_ids)]
    for side, places in zip(opens, (left[first], right[first]), strict=True):
        side[places] = side[-1] = 1
    signs = np.concatenate((2 * left_ids + opens[0][1:], 2 * (len(sides[0][1]) + right_ids) + opens[1][1:]))
    signs = signs[np.argsort(np.concatenate((2 * np.cumsum(opens[0][:-1]), 2 * np.cumsum(opens[1][:-1]) + 1)), kind="stable")]
    ends = np.cumsum(counts["n_left"] + counts["n_right"]).tolist()
    counts["groups_sha256"] = [hashlib.sha256(b"".join(shown[signs[low:high]].tolist())[:-1]).hexdigest() if high > low else ""
                               for low, high in zip([0, *ends], ends, strict=False)]

    pairs = (right_ids[right] * len(sides[0][1]) + left_ids[left])[np.argsort(text, kind="stable")]
    return counts, [np.unique(part, return_counts=True) for part in np.split(pairs, np.cumsum(counts["n_links"])[:-1])]


def _block_row(block: int, known: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    """The pairs of a whole block, each with the sum of its links."""
    pairs, times = map(np.concatenate, zip(*known, strict=True))
    pairs, which = np.unique(pairs, return_inverse=True)
    return {"block": [block], "block_links": [[{"pair": pair, "times": int(n)} for pair, n in zip(pairs.tolist(), np.bincount(which, weights=times), strict=True)]]}


def align_tokens(docs: DataFrame, left_path: str, right_path: str, block_chars: int = 12_000_000) -> DataFrame:
    """How the tokens of two tokenizers match in each row of ``docs`` (doc_id, text), one row for each.

    A path ending in .tiktoken is a rank file, any other a sentencepiece model.
    Columns: doc_id, n_left and n_right (tokens), n_groups, n_links (pairs of
    overlapping tokens), groups_sha256 (of all groups, written like
    ``1,2|3;4|5,6``), n_best (links whose pair of ids is the most frequent one
    of its right id, ties included) and count_sum (of the links' corpus counts).

    NULL and empty texts, and those that either tokenizer doesn't give back
    byte for byte, have no tokens: zeros, and '' for the digest.  Repeated rows
    count each time.  Other columns are not read.  A task holds the tokens of
    half a million characters, or of one longer text.
    """
    spark = docs.sparkSession
    files = []
    for path in (left_path, right_path):
        with open(path, "rb") as file:
            files.append((path, file.read()))
    shared = spark.sparkContext.broadcast(files)  # vocabularies have a fixed size
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = f"{', '.join(f'{name} long' for name in _COUNTS)}, groups_sha256 string"
    types = {"block": pa.int64(), **dict.fromkeys(_COUNTS, pa.int64()), "groups_sha256": pa.string(), "pairs": pa.binary(), "times": pa.binary(),
             "block_links": pa.list_(pa.struct({"pair": pa.int64(), "times": pa.int64()}))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tuple(_encoder(*file) for file in shared.value)
        shown = np.array([b"%d%c" % (number, sign) for (_, tokens, _), signs in zip(sides, (b",|", b",;"), strict=True)
                          for number in range(len(tokens)) for sign in signs], dtype=object)

        def rows(ids: pa.Array, columns: dict) -> pa.RecordBatch:
            size = len(ids)
            return pa.RecordBatch.from_pydict({"doc_id": ids} | {
                name: pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in types.items()})

        block, chars, known = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            names, texts = batch["doc_id"], [text or "" for text in batch["text"].to_pylist()]
            cuts = np.searchsorted(np.cumsum([0, *map(len, texts)]) // _PORTION, np.arange(1, sum(map(len, texts)) // _PORTION + 1))
            for low, high in pairwise(np.unique([0, *cuts, len(texts)]).tolist()):
                counts, links = _align(texts[low:high], sides, shown)
                columns = {"block": [block] * (high - low), **counts.to_dict("list")}
                columns["pairs"] = [packed(np.diff(pairs, prepend=0)) for pairs, _ in links]
                columns["times"] = [packed(times) for _, times in links]
                yield rows(names[low:high], columns)
                known += links
                chars += sum(map(len, texts[low:high]))
                if chars >= block_chars:
                    yield rows(pa.nulls(1, names.type), _block_row(block, known))
                    block, chars, known = block + 1, 0, []
        if known:
            yield rows(pa.nulls(1, names.type), _block_row(block, known))

    folder = f"{work_root(spark)}/alignment-{uuid.uuid4().hex}"
    docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, block long, {counted}, pairs binary, times binary, block_links array<struct<pair:long,times:long>>").write.parquet(folder)
    found = spark.read.parquet(folder)

    size = len(_encoder(*files[0])[1])
    links = found.where("block_links IS NOT NULL").select("block", F.inline("block_links"))
    totals = links.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.floor(F.col("pair") / size)))
    answers = links.select(F.col("block").alias("asked"), "pair").join(totals.withColumn("best", F.col("total") == most), "pair")

    def look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        known, total, best = (answers[name].to_numpy() for name in ("pair", "total", "best"))
        sums = []
        for pairs, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist(), strict=True):
            at, times = np.searchsorted(known, np.cumsum(unpacked(pairs).astype(np.int64))), unpacked(times).astype(np.int64)
            sums.append((int(times[best[at]].sum()), int((times * total[at]).sum())))
        texts = texts.select(["doc_id", *_COUNTS, "groups_sha256"])
        for name, values in zip(("n_best", "count_sum"), zip(*sums, strict=True), strict=True):
            texts = texts.append_column(name, pa.array(values, pa.int64()))
        return texts

    return found.where("block_links IS NULL").drop("block_links").groupBy("block").cogroup(answers.groupBy("asked")).applyInArrow(
        look_up, f"doc_id {kind}, {counted}, n_best long, count_sum long")
