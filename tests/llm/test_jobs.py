"""Test the standard jobs on the sample corpus against reference SQL or brute-force implementations."""

import hashlib

import duckdb
import pytest

from fleetgrid.llm import jobs, jobs_sql
from fleetgrid.llm.__main__ import main
from fleetgrid.llm.corpus import TABLE_SCHEMAS, read_table
from fleetgrid.llm.sentence_pieces import load_lattice
from tests.llm import test_fingerprints, test_line_dedup, test_repeats
from tests.llm.support import to_multiset


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return [row[:2] for row in read_table(spark, small_dir, "documents").collect()]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.benchmark_matches, jobs_sql.BENCHMARK_MATCHES_SQL),
        (jobs.repeated_passages_report, jobs_sql.REPEATED_PASSAGES_REPORT_SQL),
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["benchmark_matches", "repeated_passages_report", "similar_documents"],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).fetchall()
    assert expected
    assert to_multiset(job(spark, small_dir).collect()) == to_multiset(expected)


def test_repeated_bytes_report(spark, small_dir, documents):
    deduplicated = test_repeats.brute_force_remove_repeats(
        [(doc_id, text.encode()) for doc_id, text in documents], 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicated
    ]
    assert to_multiset(
        jobs.repeated_bytes_report(spark, small_dir).collect()
    ) == to_multiset(expected)


def test_line_chunk_dedup(spark, small_dir, documents):
    assert to_multiset(
        jobs.line_chunk_dedup(spark, small_dir).collect()
    ) == to_multiset(test_line_dedup.brute_force_line_dedup(documents))


def test_piece_ids(spark, small_dir, documents):
    processor = load_lattice().processor
    actual = (
        jobs.piece_ids(spark, small_dir)
        .select("doc_id", "token_ids", "round_trip")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, processor.encode(text), True) for doc_id, text in documents
    )


def test_document_fingerprints_via_cli(spark, small_dir, documents, tmp_path):
    main(
        ["document_fingerprints", "--tables", small_dir, "--output", f"{tmp_path}/out"]
    )
    expected = [
        (doc_id, test_fingerprints.reference_fingerprint(text))
        for doc_id, text in documents
    ]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out").collect()) == to_multiset(
        expected
    )
