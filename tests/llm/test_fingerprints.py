"""Test the multiset hash against a reference implementation and check its algebraic properties."""

import hashlib
import struct

import pytest

from fleetgrid.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    tanimoto_similarity,
    update_fingerprint,
)
from tests.llm.support import to_multiset, corpus, lines, make_edge_case_documents


def reference_fingerprint(text):
    paragraphs = [
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    ]
    vectors = [
        struct.unpack("<128h", hashlib.shake_128(paragraph).digest(256))
        for paragraph in paragraphs
    ]
    return struct.pack(
        "<128I", *(sum(lane) % 2**32 for lane in zip([0] * 128, *vectors))
    )


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(
        [("\n".join(a), "\n".join(b)) for a, b in pairs], "a string, b string"
    )
    return [
        row[0]
        for row in df.select(
            tanimoto_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "documents",
    [[*make_edge_case_documents(), (1, "wraps around\n" * 70_000)], []],
    ids=["odd", "empty"],
)
def test_edge_case_rows(spark, documents):
    actual = fingerprint_documents(corpus(spark, documents)).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    )


def test_ignores_order_and_blank_lines_but_not_multiplicity_or_content(spark):
    pairs = [
        ("abc", "cab"),
        ("ab", ["b\r", "", " a"]),
        ("", " "),
        ("ab", "abb"),
        ("ab", "aB"),
        (["a b"], "ab"),
    ]
    assert [similarity == 1 for similarity in compute_similarities(spark, pairs)] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nb\nc", "b\nc", "d\nc", "d\nb\na\nc"),
        ("a", "a", None, ""),
        (None, None, "a", "a"),
    ]
    df = spark.createDataFrame(
        edits, "before string, deleted string, inserted string, after string"
    )
    is_equal = update_fingerprint(
        fingerprint("before"), "deleted", "inserted"
    ) == fingerprint("after")
    assert all(row[0] for row in df.select(is_equal).collect())


def test_tanimoto_similarity_estimates_paragraph_jaccard_similarity(spark):
    paragraphs = lines("shared", 200)
    shifts = [0, 10, 33, 60, 100]
    actual = compute_similarities(
        spark,
        [(paragraphs[:100], paragraphs[shift : shift + 100]) for shift in shifts]
        + [("a", "")],
    )
    assert actual == pytest.approx(
        [*((100 - shift) / (100 + shift) for shift in shifts), 0], abs=0.12
    )
