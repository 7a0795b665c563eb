"""The corpus pipeline over a small folder made up for the test."""

import random

import corpus_pipeline


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(500)}" for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    passage, copied = prose(9001, 20), prose(9002, 200)
    rows = [(i, prose(i)) for i in range(100)]
    rows += [(i, prose(i) + " rubbish garbage drivel") for i in range(100, 130)]
    rows += [(200, copied), (201, copied), (202, copied.upper()), (300, prose(300) + " " + passage), (None, prose(301)), (302, None)]
    rows += [(400, prose(400) + ' password = "made-up-secret"')]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", 0 if t is None else len(t)) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(120)], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not set(texts["quality"]) & {*range(100, 130), 302}
    assert {*range(100), None, 200, 201, 202, 300, 400} <= set(texts["quality"])
    assert set(texts["quality"]) - set(texts["near_duplicates"]) == {201, 202}
    assert set(texts["near_duplicates"]) - set(texts["decontamination"]) == {300}
    assert texts["secrets"][400].endswith(' [assign]"')
    assert all(texts["secrets"][i] == t for i, t in texts["decontamination"].items() if i != 400)
    final = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in final} == set(texts["secrets"])
    assert all(r.round_trip and r.n_tokens * 4 == len(r.tokens) for r in final)
