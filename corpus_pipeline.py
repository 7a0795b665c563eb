"""From raw documents to clean training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next one's docs.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.llm import benchmark, bpe, quality, secrets, simhash
from tillstock.llm.jobs import rank_file
from tillstock.session import work_root


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules and the trained model keep."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs.select(F.struct("*").alias("doc"), "text"), model).where("quality.kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark.find_benchmark(docs.select(F.struct("*").alias("doc"), "text"), items)
    return found.where("NOT benchmark_hits.contaminated").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of each document, checked by decoding them."""
    return bpe.encode_checked(docs, rank_file()).select(
        "doc_id", "source", "lang", (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens", "round_trip")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each kept as Parquet under the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
