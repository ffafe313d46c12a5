"""The corpus operators as applied to whole tables, and the stages of the corpus pipeline."""

import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from rillet.llm import queries

COLUMNS = {
    "exact_duplicates": "doc_id keep_id group_size kept text_sha256",
    "source_mix": "doc_id size source_size target taken",
    "toxicity_scores": "doc_id held_out score predicted",
    "language_model_scores": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "repeated_passages": "doc_id n_words n_removed kept_sha256",
    "encoded_documents": "doc_id n_tokens ids_sha256 decoded_sha256",
    "middles_to_fill": "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
}


@pytest.fixture(scope="module")
def ids(spark, tiny_dir):
    return {r.doc_id for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id").collect()}


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir):
    """A data folder whose tables have no rows."""
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_every_document_has_one_row(spark, tiny_dir, ids, name):
    found = getattr(queries, name)(spark, tiny_dir)
    rows = found.collect()
    assert found.columns == COLUMNS[name].split()
    assert len(rows) == len(ids) and {r.doc_id for r in rows} == ids
    if name == "toxicity_scores":
        assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)
    if name == "language_model_scores":
        assert all(r.held_out == (remainder(r.doc_id, 7) == 2) for r in rows)
        assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
        assert all(r.n_known == r.n_tokens for r in rows if not r.held_out)
    if name == "source_mix":
        assert all(r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size for r in rows)


@pytest.mark.parametrize("name", ["exact_duplicates", "source_mix", "encoded_documents", "middles_to_fill", "page_texts", "near_vectors"])
def test_empty_tables_give_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_what_each_stage_of_the_pipeline_keeps(spark, tiny_dir):
    docs, folder = spark.read.parquet(f"{tiny_dir}/documents.parquet"), tempfile.mkdtemp(prefix="stages-")
    columns, kept = docs.columns, [docs.collect()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tiny_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append(docs.collect())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    whole, clean, single, distinct, mixed, packed = kept
    scores = {r.doc_id: r.predicted for r in queries.toxicity_scores(spark, tiny_dir).collect()}
    assert {r.doc_id for r in clean} == {i for i, toxic in scores.items() if not toxic}
    plain = lambda r: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
    assert len(single) == len({plain(r) for r in clean}) == len({plain(r) for r in single})
    assert set(distinct) <= set(single) and set(mixed) <= set(distinct)
    assert max(map(mixed.count, set(mixed))) <= queries.MIX_EPOCHS
    assert len(packed) >= len([r for r in mixed if (r.text or "").split()])
