"""Every corpus job over the smallest shared tables."""

import hashlib

import pytest
from conftest import data_dir

from tillstock.llm import jobs, pii

JOBS = {
    jobs.license_scan: "doc_id n_words n_base first_word last_word base_labels labels score",
    jobs.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    jobs.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans n_linked",
    jobs.byte_bpe: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.simhash_groups: "doc_id fingerprint component_id",
    jobs.url_filter: "page_id host path rule verdict block_probability",
    jobs.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed good_probability kept",
    jobs.warc_archives: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.contaminated_documents: "doc_id n_words n_hit n_items items_sha256 contaminated",
    jobs.token_alignment: "doc_id n_a n_b n_groups n_links groups_sha256 n_best count_sum",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_a_row_for_each_input_row(spark, job):
    folder = data_dir("sf0.001")
    result = job(spark, folder)
    assert result.columns == JOBS[job].split()
    table, key = ("pages", "page_id") if "page_id" in result.columns else ("documents", "doc_id")
    ids = [r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect()]
    assert sorted(r[0] for r in result.collect()) == sorted(ids)


def test_digests_are_those_of_the_spans_and_texts(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.personal_data(spark, folder).collect():
        spans = pii.personal_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.n_email == sum(kind == "email" for kind, _, _ in spans)
        assert row.spans.startswith(listed)
    for row in jobs.byte_bpe(spark, folder).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
