"""Test the lattice encoder against the SentencePiece library, and its max-plus scan against brute force."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetgrid.llm.piece_lattice import (
    PieceLattice,
    find_best_boundary_states,
    max_plus_product,
)
from fleetgrid.llm.sentence_pieces import decode, encode, load_lattice
from tests.llm.support import to_multiset, corpus, make_edge_case_documents


@pytest.fixture(scope="module")
def lattice():
    return load_lattice()


def make_unsplittable_texts():
    """Build texts with no safe split point, so the token at a chunk boundary depends on distant characters."""
    rng = random.Random(6)
    runs = [
        symbol * length
        for symbol in (" ", "a", "=", "ab")
        for length in (97, 258, 1001)
    ]
    return [
        *runs,
        *(
            "".join(rng.choices(alphabet, k=1500))
            for alphabet in ("thein", " -", "漢字😀𐍈é t")
        ),
    ]


def assert_encoding_matches_library(spark, lattice, documents, **sizes):
    processor = SentencePieceProcessor(model_proto=lattice.model)
    encoded = [
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in documents
    ]
    expected = [
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]
    assert to_multiset(
        encode(corpus(spark, documents), lattice, **sizes).collect()
    ) == to_multiset(expected)


@given(st.lists(st.text() | st.text(" \ntheand.,=-▁", max_size=80), max_size=4))
@settings(deadline=None)
def test_segmentation_and_decoding_match_sentencepiece(lattice, texts):
    processor = lattice.processor
    ids = lattice.segment(lattice.normalise(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert lattice.decode(ids) == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("chunks", [1, 2, 3, 6, 7])
def test_scan_finds_highest_scoring_state_sequence(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(2, 5, chunks - 1), 1]
    matrices = [rng.random(shape) for shape in zip(state_counts, state_counts[1:])]
    best_path = max(
        product(*map(range, state_counts)),
        key=lambda path: sum(m[path[k : k + 2]] for k, m in enumerate(matrices)),
    )
    assert tuple(find_best_boundary_states(matrices)) == best_path


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -1, -2, -3], (3, 4, 4))
    assert (
        max_plus_product(max_plus_product(a, b), c)
        == max_plus_product(a, max_plus_product(b, c))
    ).all()


@pytest.mark.parametrize(
    "documents", [[*make_edge_case_documents(), (1, "a▁b")], []], ids=["odd", "empty"]
)
def test_edge_case_rows(spark, lattice, documents):
    assert_encoding_matches_library(spark, lattice, documents)


@pytest.mark.parametrize("chunk_chars", [32, 45])
def test_token_ids_are_independent_of_chunk_size(spark, lattice, chunk_chars):
    documents = [
        *enumerate(make_unsplittable_texts()),
        *make_edge_case_documents(long_words=500),
    ]
    assert_encoding_matches_library(
        spark, lattice, documents, giant_bytes=0, chunk_chars=chunk_chars
    )


def test_unigram_encoding_matches_sentencepiece(spark, lattice):
    # Reuse the vocabulary with synthetic scores that sum without floating-point rounding error.
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    rng = random.Random(7)
    model.ParseFromString(lattice.model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(1024, 8192) / 1024
    texts = [
        "".join(rng.choices("etaoinshrdlu" + extra_chars, k=400))
        for extra_chars in ("", " ", " 𐍈")
    ]
    unigram_lattice = PieceLattice(model.SerializeToString())
    assert_encoding_matches_library(
        spark, unigram_lattice, list(enumerate(texts)), giant_bytes=0, chunk_chars=40
    )


def test_decodes_valid_ids_and_returns_null_for_invalid_ids(spark, lattice):
    hello_ids = lattice.processor.encode("Hello wörld 𐍈")
    lead_byte_id = lattice.processor.piece_to_id("<0xF0>")
    cases = [
        (hello_ids, "Hello wörld 𐍈"),
        ([1, *hello_ids, 2], "Hello wörld 𐍈"),
        ([], ""),
        ([lead_byte_id], "�"),
    ]
    cases += [(ids, None) for ids in (None, [None], [-1], [32_000])]
    df = spark.createDataFrame(cases, "ids array<int>, wanted string")
    assert all(
        actual == expected
        for actual, expected in df.select(decode("ids", lattice), "wanted").collect()
    )
