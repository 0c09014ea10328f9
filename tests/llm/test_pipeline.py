"""The pipeline and the jobs on small tables, among them tables with nulls, repeated rows and keys."""

import os

import numpy as np
import pytest

import corpus_pipeline
from affinity.llm import bpe, queries, simhash
from tests.conftest import data_dir

JOBS = [queries.near_duplicate_documents, queries.document_quality, queries.source_mix, queries.document_licenses,
        queries.document_tokens, queries.document_toxicity, queries.page_text, queries.page_archive]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_return_a_row_for_each_input_row(spark, job, folder):
    table = "pages" if job in (queries.page_text, queries.page_archive) else "documents"
    assert job(spark, data_dir(folder)).count() == spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").count()


def test_nearest_embeddings_against_numpy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.floor(1024 * np.array([r[1] for r in rows], "f8")).astype("i8")
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want |= {(int(ids[q]), k, int(ids[i]), int(scores[i])) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, sf001).collect()} == want


def test_stages_pass_documents_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(set(ids)) > 0.5 * len(texts)
    fps = np.array([simhash.fingerprint_of(texts[i]) for i in sorted(set(ids))], "i8").view("u8")
    apart = np.bitwise_count(fps[:, None] ^ fps[None, :]) + 64 * np.eye(len(fps), dtype=int)
    assert apart.min() > 4
    codec = bpe.Codec(queries.vocabulary(os.environ["TOKENIZER_DIR"]))
    out = corpus_pipeline.run(spark, sf001).collect()
    assert sorted(r.doc_id for r in out) == sorted(ids)
    assert all(r.intact and codec.decode(bytes(r.ids)) == texts[r.doc_id] for r in out)
