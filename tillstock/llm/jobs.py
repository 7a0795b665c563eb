"""One function per corpus job, each taking (spark, folder) and returning a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text) and, for the jobs that
need them, ``pages.parquet`` (page_id, url, html), ``benchmark.parquet``
(item_id, text), ``labels.parquet`` (doc_id, quality, toxic) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.llm import alignment, benchmark, bpe, lexical, licenses, neighbours, ngrams, pii, quality, secrets, simhash, urls, warc
from tillstock.session import work_root


def rank_file() -> str:
    """The BPE rank file used unless a job is given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices named in each document."""
    return licenses.scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, all spans, and a digest of the spans that need no linking."""
    found = secrets.secrets_by_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_linked")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict on every page's URL."""
    return urls.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the spans found by pattern, and all spans with disclosing words."""
    found = pii.find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))

    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(F.array_join(listed("base"), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(listed("base"), listed("terms")), ",").alias("spans"))


def byte_bpe(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its packed token ids and of the bytes they decode to."""
    ranks_path = ranks_path or rank_file()
    encoded = bpe.encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), ranks_path)
    decoded = bpe.decode_tokens(encoded.select("doc_id", "tokens"), ranks_path)
    return decoded.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule verdict and final verdict on the quality of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, model).select("doc_id", "quality.*")


def warc_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest and how it is stored."""
    archives = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    index = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return warc.read_records(index, archives).drop("url", "payload")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a smoothed unigram and an interpolated bigram model."""
    return ngrams.score_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and which items those are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "benchmark_hits.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten nearest other vectors of each one whose vec_id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = f"{work_root(spark)}/neighbours-{uuid.uuid4().hex}"
    neighbours.build_index(vectors).write.parquet(index)
    found = neighbours.search(spark.read.parquet(index), vectors.where(F.col("vec_id") % every == 0))
    return found.withColumnRenamed("id", "vec_id")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of each document match."""
    models = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), rank_file(), os.path.join(models, "piece_bpe_32k.model"))
    return found.withColumnsRenamed({"n_left": "n_a", "n_right": "n_b"})


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
