"""Tests for the jobs and the pipeline on sample tables and empty tables."""

import hashlib
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from braidlog.llm import jobs, statements
from braidlog.llm.fragments import resolve_tokenizer_path
from braidlog.sources.scratch import stage
from tests.llm import brute_force, samples
from tests.support.tables import assert_rows_equal, to_multiset, run_sql


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(small_dir):
    return list(
        to_multiset(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.passage_dedup, statements.PASSAGE_DEDUP_SQL),
        (jobs.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (jobs.url_verdicts, statements.URL_VERDICTS_SQL),
    ],
    ids=["passages", "components", "urls"],
)
def test_job_matches_reference_sql(spark, fleet_dir, job, sql):
    assert_rows_equal(job(spark, fleet_dir), run_sql(fleet_dir, sql))


def test_byte_dedup_digests_match_brute_force(spark, small_dir, rows):
    assert to_multiset(jobs.byte_dedup(spark, small_dir)) == Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            digest(remaining),
        )
        for (doc_id, text), (remaining, spans) in zip(
            rows, brute_force.deduplicate_bytes(rows, 100)
        )
    )


def test_token_reports_match_reference_tokenizers(spark, small_dir, rows):
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    round_trips = {
        row[0]: row[1:] for row in jobs.bpe_round_trip(spark, small_dir).collect()
    }
    counts = {row[0]: row[1:] for row in jobs.token_counts(spark, small_dir).collect()}
    for doc_id, text in rows:
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        count = len(sp_tokenizer.encode(text))
        decoded = hf_tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert round_trips[doc_id] == (
            len(ids),
            digest(np.array(ids, "<u4")),
            digest(decoded),
        )
        assert counts[doc_id][:3] == (len(text.encode()), count, count > 4096)
        assert len(sp_tokenizer.encode(text[: counts[doc_id][3]])) == min(count, 4096)


def test_neighbour_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_knn_sql = """
        SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q, embeddings c
        WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
        QUALIFY row_number() OVER (
            PARTITION BY q.vec_id ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    expected = to_multiset(run_sql(data_dir, exact_knn_sql))
    actual = to_multiset(
        jobs.embedding_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.embedding_neighbours,
        jobs.byte_dedup,
        jobs.url_verdicts,
        jobs.bpe_round_trip,
        jobs.token_counts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path, job):
    for name in "documents", "labels", "embeddings", "pages":
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_jobs_run_without_package_installed_on_executors(
    small_dir, tmp_path, monkeypatch
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from braidlog import build_session
from braidlog.llm import jobs
for job in jobs.quality_grades, jobs.bpe_round_trip, jobs.token_counts:
    assert job(build_session("local[1]"), {small_dir!r}).collect()
"""
    monkeypatch.delenv("PYTHONPATH", raising=False)
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    texts = [samples.generate_prose(rng, 200) for _ in range(100)]
    texts[80:] = [text.replace(" ", "$$$ ") for text in texts[80:]]
    unique_text = samples.generate_prose(rng, 150)
    halves = [" ".join(text.split()[:100]) for text in texts[2:4]]
    texts_to_drop = {
        100: "too short",
        101: texts[0],
        102: f"{texts[1]} more",
        103: " ".join(halves),
    }
    rows = [
        *enumerate(texts),
        *texts_to_drop.items(),
        (104, f"{halves[0]} x {unique_text}"),
        (105, None),
    ]
    docs = samples.frame(spark, [*rows, rows[5]], lang=["xx"] * 107)
    docs = docs.withColumns({"kept": F.lit("no"), "n_chars": F.length("text")})
    samples.with_conflicting_columns(docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = {
        "doc_id": range(10, 95),
        "quality": [1] * 70 + [0] * 15,
        "toxic": [0] * 85,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs, ids_by_stage = jobs.read_table(spark, str(tmp_path), "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(transform(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    assert not set(ids_by_stage[0]) & set(range(80, 100))
    assert ids_by_stage[1:] == [
        sorted([5, *range(80), 101, 102, 103, 104]),
        [*range(80), 103, 104],
        [*range(80), 104],
    ]

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert to_multiset(packed, "doc_id", "ids_crc32") == Counter(
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text).ids, 2], "<u4")))
        for doc_id, text in [*rows[:80], (104, f"x {unique_text}")]
    )
