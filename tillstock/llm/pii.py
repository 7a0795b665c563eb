"""Personal data in texts, and the words around it that give it away.

Addresses, card and phone numbers are found by pattern.  Blanking them is not
enough where other words reveal them: a nickname that stands only beside one
address discloses it.  So each word of a text that holds a protected value is
weighed by the share of all texts with the word that also hold the value.  From
that share follow the bits by which the word narrows the value down.  Words above
the upper threshold are to be removed, those above the lower one generalised,
wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.rows import in_parts
from tillstock.session import work_root

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
_MAIL = rf"[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"[0-9]++(?:\.[0-9]++){3}"
# A search that fails at the start of a run of characters would fail at all
# later ones of the run, so it begins only at the start of runs.
_AT_RUN = {"email": (re.compile(_MAIL), re.compile(rf"(?<![{_LOCAL}]){_MAIL}")),
           "ip": (re.compile(_IP), re.compile(rf"(?<![0-9]){_IP}"))}
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _runs(kind: str, text: str) -> Iterator[re.Match]:
    here, later = _AT_RUN[kind]
    at = 0
    while match := here.match(text, at) or later.search(text, at):
        yield match
        at = match.end()


def _luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(reversed(digits)):
        double = int(digit) * (1 + at % 2)
        total += double - 9 * (double > 9)
    return total % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start."""
    found = []
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in _runs("email", text)]
    found += [("ip", m.start(), m.end()) for m in _runs("ip", text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if low <= len(digits) <= high and (kind == "phone" or _luhn(digits)):
                found.append((kind, match.start(), match.end()))
    return found


def _free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """The words of ``text`` that no span touches."""
    taken, at = sorted((start, end) for _, start, end in spans), 0
    for match in _WORD.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            yield match


def _listed(words: Iterable[str]) -> str:
    return " ".join({word.lower() for word in words})


def _protected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The protected values of each text and, if it has any, its other words."""
    for texts in in_parts(batches):
        rows = []
        for text in texts:
            spans = personal_spans(text or "")
            rows.append((list({text[start:end] for _, start, end in spans}),
                         _listed(m[0] for m in _free_words(text, spans)) if spans else ""))
        yield pd.DataFrame(rows, columns=["values", "words"])


def _all_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in in_parts(batches):
        yield pd.Series([_listed(_WORD.findall(text or "")) for text in texts], dtype=object)


def _hashes(words: list[str]) -> np.ndarray:
    """What Spark's xxhash64 gives for each word in lower case."""
    return np.array([xxhash.xxh64_intdigest(word.lower().encode(), 42) for word in words], np.uint64).view(np.int64)


def find_personal_data(docs: DataFrame, generalise_bits: float = 4.0, remove_bits: float = 8.0, min_share: float = 0.5) -> DataFrame:
    """Spans of personal data of each row of ``docs`` (doc_id, text), one row for each.

    ``base`` holds the spans found by pattern, ``terms`` those of disclosing
    words as ``remove`` or ``generalise``: all places of such a word, also in
    texts that do not hold the value it discloses.  ``disclosing_words`` says
    which words these are; 9 bytes for each are held in memory.  NULL counts as
    empty; repeated rows each get a result; other columns of ``docs`` are not read.
    """
    words = disclosing_words(docs, generalise_bits, remove_bits, min_share).toArrow().sort_by("word")
    known, remove = words["word"].to_numpy(), words["remove"].to_numpy()
    span = "struct<kind:string,start:long,end:long>"

    def terms(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        spelled = list(set(_WORD.findall(text))) if len(known) else []
        if not spelled:
            return []
        hashes = _hashes(spelled)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        kinds = {spelled[i]: "remove" if remove[at[i]] else "generalise" for i in np.flatnonzero(known[at] == hashes)}
        return [(kinds[m[0]], m.start(), m.end()) for m in _free_words(text, base) if m[0] in kinds] if kinds else []

    @F.pandas_udf(f"base array<{span}>, terms array<{span}>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            rows = []
            for text in texts:
                base = personal_spans(text or "")
                rows.append([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
                             for spans in (base, terms(text or "", base))])
            yield pd.DataFrame(rows, columns=["base", "terms"])

    return docs.select("doc_id", scan("text").alias("f")).select("doc_id", "f.*")


def disclosing_words(docs: DataFrame, generalise_bits: float = 4.0, remove_bits: float = 8.0, min_share: float = 0.5) -> DataFrame:
    """Words that disclose a protected value: the hash of each, and whether to ``remove`` it.

    A word discloses a value when an estimated ``min_share`` of the texts that
    hold the word hold the value too, anywhere, and when it narrows the value
    down by ``generalise_bits`` or more; from ``remove_bits`` on it is to be removed.

    Few texts make a share look larger than it is.  So the texts that hold both
    count less by the discount n1 / (n1 + 2 n2), where n1 and n2 are how many
    pairs of value and word one text and two texts hold.  Where pairs hardly
    ever recur, a single text says almost nothing; where most do, it is enough.
    Exact copies of a text count as one text.
    """
    work_root(docs.sparkSession)
    text_key = F.md5(F.coalesce("text", F.lit(""))).alias("text_key")

    protected = F.pandas_udf(_protected, "values array<string>, words string")
    all_words = F.pandas_udf(_all_words, "string")
    word = F.explode(F.split("words", " ")).alias("word")
    found = docs.select(text_key, protected("text").alias("f")).select("text_key", "f.*").where(
        "words <> ''").dropDuplicates(["text_key"]).checkpoint()

    # Values that stand in just the same texts are weighed as one: a long list
    # of addresses would else be paired with each of its words.
    shown = found.select("text_key", F.explode("values").alias("value"))
    values = shown.groupBy("value").agg(
        F.count("*").alias("holding"), F.bit_xor(F.xxhash64("text_key")).alias("a"), F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("b"))
    groups = shown.join(values, "value").select("text_key", "holding", "a", "b").distinct()
    pairs = found.join(groups, "text_key").select("holding", "a", "b", word).groupBy(
        "holding", "a", "b", F.xxhash64("word").alias("word")).agg(F.count("*").alias("both")).checkpoint()
    once, twice = pairs.agg(F.count_if(F.col("both") == 1), F.count_if(F.col("both") == 2)).first()
    counted = F.col("both") - once / max(1, once + 2 * twice)

    # Each of n copies counts as 1/n; the rounded sum is exact.
    copied = docs.groupBy(text_key).agg(F.count("*").alias("copies")).where("copies > 1").checkpoint()
    n_copied, copies = copied.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    total = docs.count() - copies + n_copied
    if n_copied <= 1_000_000:
        copied = F.broadcast(copied)
    texts = docs.select(text_key, all_words("text").alias("words")).where("words <> ''").join(copied, "text_key", "left").select(
        word, (1 / F.coalesce("copies", F.lit(1))).alias("part")).select(F.xxhash64("word").alias("word"), "part")

    # As all texts with a word are at least those that hold both, pairs that fail here would fail below.
    likely = pairs.where(counted >= min_share * F.col("both"))
    sought = likely.select("word").distinct()
    if sought.count() <= 1_000_000:
        texts = texts.join(F.broadcast(sought), "word", "left_semi")
    texts = texts.groupBy("word").agg(F.round(F.sum("part")).cast("long").alias("texts"))

    share = counted / F.col("texts")
    bits = F.log2(share * total / F.col("holding"))
    return likely.join(texts, "word").where((share >= min_share) & (bits >= generalise_bits)).groupBy("word").agg(
        (F.max(bits) >= remove_bits).alias("remove"))
