"""Tokens, near duplicates, benchmark passages, quality, personal data, archives and n-gram scores.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash

from tillstock.llm import benchmark, bpe, ngrams, pii, quality, simhash, warc
from tillstock.llm.components import connected_components
from tillstock.llm.hashing import word_hashes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts, first=0):
    rows = [(first + i, text, "extra", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, block int")


def prose(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def lower(text):
    return (text or "").encode().lower().decode()


# --- tokens


def test_tree_encoding_equals_whole_encoding():
    with open(RANKS, "rb") as file:
        tree = bpe.Tokenizer(file.read(), leaf=7)
    pick = random.Random(5)
    pieces = ["don't", " we'll", "  ", "\n\n", "\t", "123", "é", "naïve", "...", " !", "'r", "e", "　", "日本語", "a" * 30, "\x1c", "🙂"]
    for _ in range(1500):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(60)))
        ids = tree.encode(text)
        assert ids == tree.encoding.encode_ordinary(text), text
        assert tree.decode(ids) == text.encode()


def test_tokens_of_odd_and_long_texts(spark):
    texts = [None, "", "hello world", prose(1, 60_000), "x" * 200_000, " " * 5000, "hello world"]
    with open(RANKS, "rb") as file:
        plain = bpe.Tokenizer(file.read()).encoding
    rows = bpe.decode_tokens(bpe.encode_texts(docs(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == (row.text or "").encode()
        assert np.frombuffer(row.tokens, "<u4").tolist() == plain.encode_ordinary(row.text or "")
    assert isinstance(plain, tiktoken.Encoding)


# --- near duplicates


def plain_fingerprint(text, width=4):
    words = WORDS.findall(lower(text))
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_comparing_all_pairs(spark):
    base = prose(3, 300).split()
    texts = [None, "", " ", "One", "one two three", "One two three four five", "one two three"]
    for seed in range(150):
        words = list(base)
        for at in random.Random(seed).sample(range(300), seed % 5):
            words[at] = f"new{seed}"
        texts.append(" ".join(words))
    texts += [prose(seed, 50) for seed in range(100, 150)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and group[j] > group[i]:
                    group[j], changed = group[i], True
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(spark, texts)).collect()}
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_one_of_each_group(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "block"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_links_at_the_distance_limit_are_found(spark):
    pick = random.Random(9)
    start, chain = pick.getrandbits(64), []
    for _ in range(60):
        for bit in pick.sample(range(64), 4):
            start ^= 1 << bit
        chain.append(start - (1 << 63))
    far = [pick.getrandbits(64) - (1 << 63) for _ in range(300)]
    linked = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in chain + far + chain], "fingerprint long"))
    component = {r.fingerprint: r.component for r in linked.collect()}
    assert len(component) == len({*chain, *far})
    assert len({component[x] for x in chain}) == 1
    assert len({component[x] for x in far}) == len(far)


def test_components(spark):
    pick = random.Random(4)
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(50)] + [(pick.randrange(200, 260), pick.randrange(200, 260)) for _ in range(40)]
    label = {n: n for e in edges for n in e}
    for _ in range(200):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: c for n, c in label.items() if n in got}
    assert {n for e in edges for n in e if e[0] != e[1]} == set(got)


# --- benchmark passages


def test_benchmark_hits_match_brute_force(spark):
    items = [("b2", prose(21, 30)), ("b1", prose(22, 13)), ("b3", "Short, question?"), ("b4", ""), ("b5", None), (None, "stray"), ("b1", prose(22, 13))]
    b2, b1 = items[0][1].split(), items[1][1]
    texts = [None, "", "a short QUESTION indeed", prose(23, 400) + " " + " ".join(b2[3:20]).upper() + " é-" + " ".join(b2[3:16]),
             " ".join(b2[:12]), f"({b1})" + prose(24, 300), prose(25, 3000) + " " + b1, "shortquestion", "short question short question", prose(26, 50_000)]
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r for r in benchmark.find_benchmark(docs(spark, texts), table).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item_id, text in items:
        words = word.findall(lower(text))
        for at in range(max(1, len(words) - 12) if words and item_id else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(item_id)
    for i, text in enumerate(texts):
        places = list(word.finditer(lower(text)))
        words, hit, found = [m[0] for m in places], set(), set()
        for at in range(len(words)):
            for size in (13, 2):
                if owners := windows.get(tuple(words[at:at + size])) if at + size <= len(words) else None:
                    hit |= set(range(at, at + size))
                    found |= owners
        got = rows[i].benchmark_hits
        assert (got.n_words, got.n_hit, got.items) == (len(words), len(hit), sorted(found)), text and text[:80]
        assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        inside = {k for k, m in enumerate(places) for s, e in zip(got.starts, got.ends, strict=True) if s <= m.start() and m.end() <= e}
        assert inside == hit
    assert rows[3].row == "extra"


def test_large_benchmark_is_refused(spark):
    table = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    with pytest.raises(ValueError, match="in parts"):
        benchmark.find_benchmark(docs(spark, ["a"]), table, max_benchmark_chars=2)


# --- quality


def plain_counts(text, window=8):
    words = WORDS.findall(text or "")
    seen = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    repeated = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_held_out_accuracy(spark):
    pick = random.Random(8)
    bad = "rubbish garbage drivel".split()
    texts = [prose(i, 80) if i % 3 else f"{prose(i, 60)} {pick.choice(bad)} {prose(i + 1, 20)} {pick.choice(bad)}" for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    table = docs(spark, texts)
    model = quality.train(table, labels)
    odd = [None, "", "x\nx\n \nx", " ".join(["a b c d e f g h i"] * 3), "A b c d e f g h a b c d e f g h", "é# |\x85é " * 30, prose(3, 30_000)]
    rows = {r.doc_id: r.quality for r in quality.judge(docs(spark, odd, 1000).union(table), model).collect()}
    for i, text in enumerate(odd):
        assert tuple(rows[1000 + i])[:5] == plain_counts(text), text
    assert rows[1000].base_failed and not rows[1000].kept
    right = [rows[i].kept == (i % 3 > 0) for i in range(400, 600)]
    assert sum(right) >= 190


def test_quality_without_labels_uses_the_rules(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    table = docs(spark, [prose(1, 30), "too short"])
    assert quality.train(table, labels) is None
    assert [r.quality.kept for r in quality.judge(table, None).orderBy("doc_id").collect()] == [True, False]


def test_word_hashes_of_long_data():
    data = ("a bb ccc\n" * 300_000).encode()
    hashes = word_hashes(data)
    assert len(hashes) == 900_000 and len(np.unique(hashes)) == 3
    assert hashes[0] == word_hashes(b" a")[0]
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


# --- personal data


def plain_personal(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_personal_spans_match_plain_patterns():
    pick = random.Random(3)
    for _ in range(40_000):
        text = "".join(pick.choice("a1.@_-+ 0(é.1@b") for _ in range(pick.randrange(26)))
        assert pii.personal_spans(text) == plain_personal(text), text
    assert pii.personal_spans("4111 1111 1111 1111 +1 (499) 555-6503") == [("card", 0, 19), ("phone", 20, 37)]
    assert pii.personal_spans("1" * 300_000 + "0" * 5000 + ".1.1.1") == []


def test_disclosing_words_are_found_once_contexts_differ(spark):
    texts = [None, "", "nothing here"]
    texts += [f"{prose(i, 30)} ask Zorblatt at zed@mail.example.com {prose(i + 50, 30)}" for i in range(6)]
    texts += [f"{prose(7, 30)} copied Quibbler at copy@mail.example.com {prose(8, 30)}"] * 6
    texts += [f"{prose(i, 60)} ask at home" for i in range(200, 300)]
    rows = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts), generalise_bits=3).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == plain_personal(text or "")
        named = {text[s.start:s.end] for s in rows[i].terms}
        assert named == ({"Zorblatt"} if 3 <= i < 9 else set())


def test_words_disclose_values_of_two_texts_and_of_a_shared_signature(spark):
    signature = ("thank you and with kind regards, Wendeline Oxbarrow, harbour office, wen@mail.example.com, "
                 "open on weekdays from nine to five, closed on all the usual holidays")
    texts = [f"{prose(i, 30)} ask Zorblatt at zed@mail.example.com {prose(i + 50, 30)}" for i in range(2)]
    texts += [f"{prose(i, 40)} {signature}" for i in range(100, 105)]
    texts += [f"{prose(i, 60)} ask the harbour office, open on weekdays, regards" for i in range(200, 300)]
    rows = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        named = {text[s.start:s.end] for s in rows[i].terms}
        assert named & {"Zorblatt", "Wendeline", "Oxbarrow", "harbour", "ask"} == (
            {"Zorblatt"} if i < 2 else {"Oxbarrow", "Wendeline"} if i < 7 else set())


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    far = prose(1, 300)
    texts = [f"Zorblatt called. {prose(i, 300)}\n\nwrite to zed@mail.example.com {far}\n\nso said ZORBLATT" for i in range(6)]
    texts += [f"{prose(9, 30)} Zorblatt went home", "people called and said so, write home"]
    texts += [f"{prose(i, 60)} people called and said so, write home, they went" for i in range(200, 400)]
    rows = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        places = [m.span() for m in re.finditer("zorblatt", text, re.IGNORECASE)]
        assert [(s.start, s.end) for s in rows[i].terms] == places
        assert len(places) == (2 if i < 6 else i == 6)


def test_long_lists_of_values_are_paired_once_with_each_word(spark):
    people = " ".join(f"n{i}@mail.example.com" for i in range(3000))
    texts = [f"{people} Zorblatt {prose(i, 20)}" for i in range(3)] + [f"nobody {prose(i, 20)}" for i in range(100)]
    rows = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts)).collect()}
    assert all(len(rows[i].base) == 3000 and len(rows[i].terms) == 1 for i in range(3))
    assert not any(rows[i].terms for i in range(3, len(texts)))


def test_results_leave_python_in_small_parts():
    texts = pd.Series(["Zorblatt zed@mail.example.com", None] * 1500)
    for scan in (pii._protected, pii._all_words):
        parts = list(scan(iter([texts])))
        assert max(map(len, parts)) <= 500 and sum(map(len, parts)) == len(texts)


# --- archives


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>é</p>" * 300, "<b>x</b>" * 200
    pages = [(1, "http://a/", big), (5, "http://b/\r\nWARC-Type: x", big), (3, None, big), (2, "http://c/", "small"), (4, "http://d/", "small"),
             (6, "http://e/", None), (7, "http://f/", other), (5, "http://b/", big), (None, "http://g/", big), (2**60 + 1, "http://h/", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, file string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(table, folder)
    assert index.count() == len(pages)
    rows = warc.read_records(index, folder, max_gap=100, max_range=500).collect()
    key = lambda row: (str(row[0]), str(row[1]))
    expected = [(i, hashlib.sha1((html or "").encode()).hexdigest(), len((html or "").encode()), 5 if html == big and i != 5 else None)
                for i, _, html in pages]
    assert sorted(((r.page_id, r.payload_digest, r.payload_bytes, r.refers_to) for r in rows), key=key) == sorted(expected, key=key)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in rows)
    one = warc.read_records(index.where("page_id = 7"), folder).collect()
    assert [r.payload.decode() for r in one] == [other]
    for file in {r.file for r in index.select("file").collect()}:
        with open(file, "rb") as archive:
            assert zlib.decompress(archive.read(), wbits=31).startswith(b"WARC/1.1\r\n")


# --- n-gram scores


def test_scores_match_plain_counts(spark):
    texts = [None, "", "The the THE", prose(2, 5000)] + [prose(i, 5 + i % 40, 60) for i in range(300)] + ["never seen words"] * 3
    rows = {r.doc_id: r for r in ngrams.score_texts(docs(spark, texts), block_chars=2000).collect()}
    tokens = [[*WORDS.findall(lower(t)), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
        assert row.score < 0


def test_pairs_help_on_held_out_texts(spark):
    pick = random.Random(6)
    follows = {w: pick.sample(range(200), 3) for w in range(200)}

    def chain():
        word = pick.randrange(200)
        for _ in range(60):
            yield f"w{word}"
            word = pick.choice(follows[word])

    rows = ngrams.score_texts(docs(spark, [" ".join(chain()) for _ in range(800)])).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_empty_tables(spark, tmp_path):
    empty, labels = docs(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encode_texts(empty, RANKS).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert benchmark.find_benchmark(empty, items).count() == 0
    assert benchmark.find_benchmark(docs(spark, ["a"]), items).first().benchmark_hits.n_hit == 0
    assert quality.judge(empty, quality.train(empty, labels)).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert ngrams.score_texts(empty).count() == 0
    folder = f"file://{tmp_path}/none"
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder), folder).count() == 0
