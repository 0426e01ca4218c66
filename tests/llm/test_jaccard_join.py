"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from fleetgrid.llm.jaccard_join import deduplicate_by_class, similarity_classes
from fleetgrid.llm.minhash import Banding, hash_ngrams
from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_documents,
    generate_text,
)


def brute_force_classes(documents):
    def get_ngrams(text):
        words = (text or "").encode().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    ngram_sets = {doc_id: get_ngrams(text) for doc_id, text in documents}
    neighbours = {
        a: [
            b
            for b, y in ngram_sets.items()
            if a != b and x and 5 * len(x & y) >= 4 * len(x | y)
        ]
        for a, x in ngram_sets.items()
    }
    class_ids = {}
    for root_id in sorted(ngram_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, class_ids[doc_id], len(neighbours[doc_id])) for doc_id in ngram_sets
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def make_duplicate_clusters():
    """Build near-duplicates above and below the threshold, exact duplicates, a transitive chain, and short and unique texts."""
    rng = random.Random(3)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text("crowd", 150), rng, rng.randrange(5))
        for _ in range(90)
    ]
    texts += (
        [generate_text("copy", 40)] * 60
        + [generate_text(n, 50) for n in range(20)]
        + ["two words", "two\n words", "two"]
    )
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def collect_similarity_classes(spark, documents, **sizes):
    return (
        similarity_classes(corpus(spark, documents), **sizes)
        .select("doc_id", "class_id", "n_links")
        .collect()
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding.for_recall(0.8, 0.9, 128).rows > 5
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    banding = Banding(bands=24, rows=5)
    word_lists = [generate_text(n, 104).split() for n in range(300)]
    text_arrays = [
        pa.array([" ".join(words[start : start + 94]) for words in word_lists])
        for start in (0, 10)
    ]
    left_hashes, right_hashes = (
        banding.band_hashes(*hash_ngrams(texts, 5)) for texts in text_arrays
    )
    assert (left_hashes == right_hashes).mean() == pytest.approx(0.8**5, abs=0.02)
    assert (left_hashes == right_hashes).any(axis=1).all()


def test_classes_and_link_counts_match_brute_force(spark):
    assert to_multiset(
        collect_similarity_classes(spark, make_duplicate_clusters())
    ) == to_multiset(brute_force_classes(make_duplicate_clusters()))


def test_tiling_large_buckets_counts_each_link_once(spark, as_at_scale):
    assert to_multiset(
        collect_similarity_classes(spark, make_duplicate_clusters(), tile_texts=12)
    ) == to_multiset(brute_force_classes(make_duplicate_clusters()))


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("tie", 14).split()
    documents = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
    ]
    assert to_multiset(collect_similarity_classes(spark, documents)) == to_multiset(
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    )


def test_edge_case_rows(spark):
    documents = make_edge_case_documents()
    df = corpus(spark, documents)
    classes_df = similarity_classes(df)
    expected = brute_force_classes(
        [document for document in documents if document[0] is not None]
    )
    assert to_multiset(
        classes_df.select("doc_id", "class_id", "n_links").collect()
    ) == to_multiset(expected)
    retained_ids = [
        (doc_id,) for doc_id, class_id, _ in expected if doc_id == class_id
    ] + [(None,)] * 2
    assert to_multiset(
        deduplicate_by_class(df, classes_df).select("doc_id").collect()
    ) == to_multiset(retained_ids)


def test_empty_table(spark):
    assert collect_similarity_classes(spark, []) == []
