"""Nearest vectors, aligned tokens and ranked documents against brute force."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir

from tillstock.llm import alignment, jobs, lexical, neighbours

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vectors(spark, rows, kind="double"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, score string, shard int")


def find(index, queries, tmp_path, **options):
    index.write.parquet(f"{tmp_path}/index")
    found = defaultdict(list)
    for row in neighbours.search(index.sparkSession.read.parquet(f"{tmp_path}/index"), queries, **options).orderBy("query_id", "rank").collect():
        assert row.rank == len(found[row.query_id]) + 1
        found[row.query_id].append((row.score, row.id))
    return found


def nearest(rows, query, k):
    wanted = np.array(dict(rows)[query])
    return sorted((math.sqrt(((np.array(v) - wanted) ** 2).sum()), i) for i, v in rows if i != query)[:k]


def test_small_sets_are_searched_in_full(spark, tmp_path):
    pick = np.random.default_rng(3)
    good = [(i, pick.normal(size=6).tolist()) for i in range(60)] + [(100 + i, [1.0] * 6) for i in range(40)]
    odd = [(200, None), (201, [0.0] * 6), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [float("nan")] * 6), (204, [float("inf")] * 6), (None, [2.0] * 6), (205, [])]
    table = vectors(spark, [(*row, "x", 1) for row in good + odd + [(300, [1.0, 2.0]), (301, [1.0, 3.0])]])
    found = find(neighbours.build_index(table), table, tmp_path)
    assert set(found) == {i for i, _ in good} | {300, 301}
    for query in [*range(0, 60, 7), 100, 139]:
        expected = nearest(good, query, 10)
        assert [i for _, i in found[query]] == [i for _, i in expected]
        assert [s for s, _ in found[query]] == pytest.approx([s for s, _ in expected], abs=1e-12)
    assert found[300] == [(1.0, 301)]


def test_graphs_find_nine_in_ten(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    queries = table.where("vec_id % 50 = 0")
    found = find(neighbours.build_index(table, max_shard=700), queries, tmp_path, beam=80)
    hits = [len({i for _, i in found[q.vec_id]} & {i for _, i in nearest(rows, q.vec_id, 10)}) for q in queries.collect()]
    assert sum(hits) >= 9 * len(hits)


def test_no_vectors_no_finds(spark, tmp_path):
    assert not find(neighbours.build_index(vectors(spark, [], "float")), vectors(spark, [(1, [1.0], "x", 1)], "float"), tmp_path)


def slow_alignment(texts):
    """Each text's groups and links, token by token."""
    ((encode, names, _), (split, pieces, _)) = (alignment._encoder(p, open(p, "rb").read()) for p in (RANKS, PIECES))
    found = {}
    for key, text in texts.items():
        groups, links = [], []
        left, right = encode([text])[0], split([text])[0]
        same = text and all(b"".join(t[i] for i in ids) == f" {text}".encode() for ids, t in ((left, names), (right, pieces)))
        i = j = a = b = 0  # the next tokens, and how many bytes lie before them
        while same and i < len(left):
            if a == b:
                groups.append(([left[i]], [right[j]]))
            links.append((left[i], right[j]))
            over = a + len(names[left[i]]), b + len(pieces[right[j]])
            if over[0] <= over[1]:
                i, a = i + 1, over[0]
            if over[1] <= over[0]:
                j, b = j + 1, over[1]
            if over[0] != over[1]:
                groups[-1][over[0] > over[1]].append(left[i] if over[0] < over[1] else right[j])
        found[key] = groups, links
    return found


def test_alignment_equals_a_walk_over_the_tokens(spark):
    texts = {1: "The unbelievable tokenizers' antidisestablishment!", 2: None, 3: "", 4: "naïve café 東京 🎉\n\n  indented\t<|endoftext|>", 5: "the the the",
             6: "the the the", 7: "a▁b", 8: " ", 9: "word " * 40_000, 10: "x" * 3_000, 11: "\x00\r\n"}
    rows = [(key, text, 0, "x") for key, text in texts.items()]
    table = spark.createDataFrame(rows + [(None, "the end", 1, "y")], "doc_id long, text string, block long, pairs string")
    expected = slow_alignment({key: text or "" for key, text in texts.items()} | {None: "the end"})
    count = Counter(link for _, links in expected.values() for link in links)
    best = defaultdict(int)
    for (_, right), times in count.items():
        best[right] = max(best[right], times)
    found = alignment.align_tokens(table, RANKS, PIECES, block_chars=60).collect()
    assert len(found) == len(expected)
    for row in found:
        groups, links = expected[row.doc_id]
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row.groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if shown else ""), row.doc_id
        assert (row.n_left, row.n_right) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(count[link] == best[link[1]] for link in links)
        assert row.count_sum == sum(count[link] for link in links)
    assert next(row for row in found if row.doc_id == 7).n_left == 0
    assert not alignment.align_tokens(table.where("false"), RANKS, PIECES).collect()


def slow_ranking(docs, items, k):
    def words(text):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)

    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    number, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(word for _, c in held for word in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            score = 0
            for word in words(text):
                if c[word]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[word] + 1)))
                    score += weight * (10**9 * c[word] // (1000 * c[word] + 8 * (25 + 75 * c.total() * number // length)))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return found


def test_ranking_equals_brute_force(spark):
    docs = [(i, f"common {'rare ' * (i % 5)}word{i % 7} Ünï{i % 3}") for i in range(80)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "RARE common"), (104, "rare common"), (105, "filler " * 50_000 + "rare")]
    items = [(1, "common rare"), (2, "Rare rare WORD3 ünï1"), (3, "absent"), (4, ""), (5, None), (6, "word5-word6")]
    table = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, item_id int, score int").repartition(7)
    asked = spark.createDataFrame([(*row, 1) for row in [*items, items[0], (None, "common")]], "item_id long, text string, doc_id int")
    expected = slow_ranking(docs, items, 10)
    for chars in (20_000_000, 15):  # one block of items, and several
        assert sorted(map(tuple, lexical.rank_documents(table, asked, block_chars=chars).collect())) == expected
    assert not lexical.rank_documents(table.where("false"), asked).collect()
    assert not lexical.rank_documents(table, asked.where("false")).collect()


def test_search_jobs_over_the_shared_tables(spark):
    folder = data_dir("sf0.001")
    docs, items = (list(map(tuple, spark.read.parquet(f"{folder}/{t}.parquet").select(key, "text").collect()))
                   for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_search(spark, folder).collect())) == slow_ranking(docs, sorted(items), 10)
    found = jobs.nearest_vectors(spark, folder)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {r.query_id % 100 for r in found.collect()} == {0}
