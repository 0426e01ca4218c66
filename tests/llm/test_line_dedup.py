"""Test content-defined chunking of lines, and chunk deduplication against brute force."""

import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgrid.llm import line_dedup
from fleetgrid.llm.line_dedup import find_chunk_boundaries, remove_repeated_chunks
from tests.llm.support import to_multiset, corpus, lines, make_edge_case_documents


def brute_force_line_dedup(documents):
    def split_into_chunks(text):
        doc_lines = text.encode().split(b"\n") if text else []
        ranges = [
            (a, b)
            for a, b in pairwise(find_chunk_boundaries(doc_lines))
            if sum(bool(line.strip()) for line in doc_lines[a:b]) > 1
        ]
        return doc_lines, [(a, b, tuple(doc_lines[a:b])) for a, b in ranges]

    occurrences = [
        (c, doc_id, a)
        for doc_id, text in documents
        if doc_id is not None
        for a, _, c in split_into_chunks(text)[1]
    ]
    first_seen = {
        content: (doc_id, start)
        for content, doc_id, start in sorted(occurrences, reverse=True)
    }
    for doc_id, text in documents:
        doc_lines, chunks = split_into_chunks(text)
        spans = [
            (a, b)
            for a, b, content in chunks
            if doc_id is not None and first_seen[content] < (doc_id, a)
        ]
        retained = [
            line
            for index, line in enumerate(doc_lines)
            if not any(a <= index < b for a, b in spans)
        ]
        yield doc_id, text and b"\n".join(retained).decode(), len(doc_lines), len(
            doc_lines
        ) - len(retained), spans


def make_boilerplate_documents():
    rng = random.Random(2)
    line_pool = [*lines("pool", 3), "", " "]
    return [
        (
            n,
            "\n".join(
                lines(n, n % 5)
                + lines("footer", 25) * (n % 3)
                + rng.choices(line_pool, k=n % 11)
            ),
        )
        for n in rng.sample(range(90), 90)
    ]


@given(
    st.lists(st.binary(max_size=2), max_size=60), st.integers(1, 4), st.integers(2, 4)
)
def test_chunks_cover_text_and_respect_minimum_length(doc_lines, window, min_lines):
    bounds = find_chunk_boundaries(doc_lines, window, min_lines)
    assert (bounds[0], bounds[-1]) == (0, len(doc_lines))
    assert all(
        end - start >= min(min_lines, len(doc_lines)) for start, end in pairwise(bounds)
    )


@pytest.mark.parametrize("shift", [1, 2, 7])
def test_chunk_boundaries_are_shift_resistant(shift):
    passage, prefix = (
        [line.encode() for line in lines(*args)]
        for args in (("passage", 90), ("before", shift))
    )
    stable_bounds = [bound for bound in find_chunk_boundaries(passage) if bound > 2]
    assert len(stable_bounds) > 20
    assert [
        bound - shift
        for bound in find_chunk_boundaries(prefix + passage)
        if bound > shift + 2
    ] == stable_bounds


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_rows(spark, documents):
    assert to_multiset(
        remove_repeated_chunks(corpus(spark, documents)).collect()
    ) == to_multiset(brute_force_line_dedup(documents))


def test_deduplicates_hot_chunks_across_blocks(spark, as_at_scale):
    documents = make_boilerplate_documents()
    actual = remove_repeated_chunks(
        corpus(spark, documents), block_bytes=4000
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(documents))
    assert sum(row.n_removed for row in actual) > 0.6 * sum(
        row.n_lines for row in actual
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", len)
    documents = make_boilerplate_documents()
    assert to_multiset(
        remove_repeated_chunks(corpus(spark, documents)).collect()
    ) == to_multiset(brute_force_line_dedup(documents))


def test_fully_removes_duplicate_with_blank_lines_between_paragraphs(spark):
    text = "\n\n".join(lines("spaced", 20)) + "\n"
    result_df = remove_repeated_chunks(corpus(spark, [(1, text), (2, text)]))
    assert dict(result_df.select("doc_id", "text").collect()) == {1: text, 2: ""}


def test_preserves_single_repeated_line_and_passthrough_columns(spark):
    documents = [
        (n, "\n".join([*lines(n, 3), "", "All rights reserved.", "", *lines(-n, 3)]))
        for n in range(1, 30)
    ]
    result_df = remove_repeated_chunks(
        corpus(spark, documents), carry=["block", "lang", "spans"]
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "block", "lang").collect()
    ) == to_multiset((*d, "extra", None) for d in documents)
