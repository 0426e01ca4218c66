"""Test benchmark decontamination against a brute-force comparison of all document-item pairs."""

import math
import random
import re

import pytest

from fleetgrid.llm.decontamination import (
    Partition,
    find_benchmark_matches,
    drop_contaminated_documents,
)
from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def brute_force_contamination(documents, items):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        width = width or min(len(words), 5)
        return width, {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        }

    for item_id, item in set(items):
        width, item_shingles = get_shingles(item, None)
        for doc_id, text in set(documents) if item_shingles else ():
            if 5 * (
                n_shared := len(item_shingles & get_shingles(text, width)[1])
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, n_shared, len(item_shingles), n_shared / len(
                    item_shingles
                )


def assert_matches_brute_force(spark, documents, items):
    actual = (
        find_benchmark_matches(corpus(spark, documents), benchmark(spark, items))
        .drop("text_hash")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_contamination(documents, items)
    )
    return actual


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_partition_false_negative_rate_is_bounded(threshold):
    for size in range(1, 1500):
        partition = Partition.tuned(size.bit_length() - 1, threshold, 1e-6)
        n_shared, n_sampled = math.ceil(threshold * size - 1e-9), min(
            size, partition.sketch_length
        )
        n_misses = sum(
            math.comb(n_shared, k) * math.comb(size - n_shared, n_sampled - k)
            for k in range(partition.quota)
        )
        assert n_misses / math.comb(size, n_sampled) <= 1e-6


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_partially_quoted_items_of_varying_size(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_at_scale")
    rng = random.Random(4)
    items = [
        (n, generate_text(("item", n), size))
        for n, size in enumerate([3, 5, 6, 9, 14, 24, 44, 90, 304])
    ]
    documents = [(-n, generate_text(n, 200)) for n in range(1, 10)]
    for doc_id in range(120):
        words = rng.choice(items)[1].split()
        quoted = ",\n".join(words[: round(len(words) * rng.uniform(0.7, 1.05))]).upper()
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(500))} «{quoted}» {generate_text((doc_id,), 9)}",
            )
        )
    assert 40 < len(assert_matches_brute_force(spark, documents, items)) < 110


def test_containment_threshold_is_inclusive(spark):
    words = generate_text("tie", 14).split()
    matches = assert_matches_brute_force(
        spark,
        [(1, " ".join(words[:12])), (2, " ".join(words[:11]))],
        [(7, " ".join(words))],
    )
    assert [(row.doc_id, row.containment) for row in matches] == [(1, 0.8)]


def test_edge_case_rows(spark):
    documents = make_edge_case_documents()
    texts = dict(documents)
    items = [
        (1, None),
        (2, " ?! "),
        (None, texts[9006][:150]),
        *[(3, texts[9008][-200:])] * 2,
        (3, generate_text("one", 30)),
    ]
    contaminated_ids = {
        row.doc_id for row in assert_matches_brute_force(spark, documents, items)
    }
    assert contaminated_ids == {None, 9005, 9006, 9007, 9008}

    df = corpus(spark, documents)
    decontaminated_df = drop_contaminated_documents(
        df, find_benchmark_matches(df, benchmark(spark, items))
    ).select("doc_id", "text")
    clean_documents = [
        document for document in documents if document[0] not in contaminated_ids
    ]
    assert to_multiset(decontaminated_df.collect()) == to_multiset(
        [*clean_documents, (None, None), (9007, generate_text("other", 70))]
    )


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a b c")]), ([(1, "a b c d e f")], [])]
)
def test_empty_tables(spark, documents, items):
    assert assert_matches_brute_force(spark, documents, items) == []
