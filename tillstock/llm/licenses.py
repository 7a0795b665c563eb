"""License notices found by diagonal voting.

Every three-word gram of a text is joined with the grams of a small table of
license phrases and notices.  A hit of text word ``p`` on template word ``q``
votes for the diagonal ``p - q``, which is where the template would start.
A phrase stands in the text where its diagonal has every vote.  A longer
notice may have words added or left out, which moves the rest of it to a
neighbouring diagonal; neighbours are merged before their votes are weighed.
Each place of the template counts once, however often its words are repeated.
The join compares the words of each gram as well as its hash, so all votes are
exact.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license when they stand in a text word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

#: Notices that name a license when most of their words stand in order.
NOTICES = {
    "apache-2": [
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ],
    "gpl-3": ["licensed under the gnu general public license version 3"],
    "gpl": [
        "you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation",
    ],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
    ],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
}

#: A word is a run of ASCII digits and letters and of characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_grams(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """The grams of all templates: a table of a few hundred rows, whatever the corpus."""
    rows, number = [], 0
    for exact, group in ((True, phrases), (False, notices)):
        for label, texts in group.items():
            for text in texts:
                words = text.split()
                if not 3 <= len(words) <= 65:
                    raise ValueError(f"a template needs 3 to 65 words: {text!r}")
                for at in range(len(words) - 2):
                    rows.append((number, label, exact, len(words) - 2, at, *words[at:at + 3]))
                number += 1
    grams = spark.createDataFrame(
        rows, "template int, label string, exact boolean, n_grams int, at int, t0 string, t1 string, t2 string")
    return grams.withColumn("gram", F.xxhash64("t0", "t1", "t2"))


def scan_licenses(docs: DataFrame, phrases: dict[str, list[str]] | None = None,
                  notices: dict[str, list[str]] | None = None,
                  max_shift: int = 3, min_share: float = 0.7) -> DataFrame:
    """License labels of each row of ``docs`` (doc_id, text), one row for each.

    ``n_base`` counts the places where a phrase stands; ``first_word`` and
    ``last_word`` are the first and last of them (words from 0).  ``labels``
    adds those of notices of which ``min_share`` of the grams stand on
    diagonals at most ``max_shift`` apart.  ``score`` is the best share of any
    template.  NULL and empty texts have no words and no labels; repeated rows
    each get their own result; other columns of ``docs`` are not read.
    """
    templates = template_grams(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    words = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0)).alias("words"))
    size = F.size("words")
    grams = words.select(
        "row", "doc_id", size.cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(
            F.col("words").alias("w0"), F.slice("words", 2, size).alias("w1"), F.slice("words", 3, size).alias("w2"),
        )).alias("p", "g"))
    grams = grams.select("row", "doc_id", "n_words", F.coalesce("p", F.lit(0)).alias("p"),
                         F.col("g.w0").alias("w0"), F.col("g.w1").alias("w1"), F.col("g.w2").alias("w2"))
    # The row of word 0 stays without a hit, so that every text keeps a row.
    votes = grams.join(
        F.broadcast(templates),
        (F.xxhash64("w0", "w1", "w2") == F.col("gram"))
        & (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")),
        "left").where((F.col("p") == 0) | F.col("template").isNotNull())
    diagonals = votes.groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "n_grams", (F.col("p") - F.col("at")).alias("diagonal"),
    ).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("places"), F.min("p").alias("low"), F.max("p").alias("high"))

    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    breaks = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift), 1).otherwise(0)
    spans = diagonals.withColumn("breaks", breaks).withColumn("span", F.sum("breaks").over(in_order)).groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "n_grams", "span",
    ).agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("places")).alias("votes"),
          (F.max("high") - F.min("low") + 1).alias("length"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("n_grams"))
    fits = F.col("length") <= F.col("n_grams") + 2 * max_shift
    base = F.col("exact") & (F.col("votes") == F.col("n_grams"))
    found = base | (~F.col("exact") & fits & (share >= min_share))
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        _labels(base).alias("base_labels"), _labels(found).alias("labels"),
        F.coalesce(F.max(F.when(F.col("exact") | fits, share)), F.lit(0.0)).alias("score"),
    ).drop("row")


def _labels(condition: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
