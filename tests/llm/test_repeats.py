"""Test suffix-array and substring deduplication against brute force."""

import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgrid.llm.blocks import Blocks
from fleetgrid.llm.corpus import declared
from fleetgrid.llm.deep_shallow import rank_suffixes
from fleetgrid.llm.segments import ByteUnits, SegmentedCorpus, WindowConfig, WordUnits
from fleetgrid.llm.substring_dedup import group_by_prefix, remove_repeated_passages
from fleetgrid.llm.suffix_array_dedup import remove_repeated_bytes
from fleetgrid.session import temporary_settings
from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(documents, length):
    """Yield each document's ID, length, removed spans and retained units (bytes or words)."""
    first_doc_ids = {}
    for doc_id, units in sorted(
        document for document in documents if document[0] is not None
    ):
        for start in range(len(units) - length + 1):
            first_doc_ids.setdefault(units[start : start + length], doc_id)
    for doc_id, units in documents:
        removed_mask = [False] * len(units)
        for start in range(len(units) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[units[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            unit for unit, is_removed in zip(units, removed_mask) if not is_removed
        ]
        yield doc_id, len(units), [(run[0], run[-1] + 1) for run in runs], retained


def assert_bytes_match(spark, documents, length=50, **sizes):
    actual = remove_repeated_bytes(corpus(spark, documents), length, **sizes).collect()
    expected = brute_force_remove_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in documents], length
    )
    assert to_multiset((*row[:3], list(row.kept)) for row in actual) == to_multiset(
        expected
    )


def assert_words_match(spark, documents, length=50, **sizes):
    actual = remove_repeated_passages(
        corpus(spark, documents), length, **sizes
    ).collect()
    expected = brute_force_remove_repeats(
        [(doc_id, tuple((text or "").encode().split())) for doc_id, text in documents],
        length,
    )
    assert to_multiset(
        (*row[:3], row.kept.encode().split()) for row in actual
    ) == to_multiset(expected)


def make_overlapping_documents(alphabet, separator):
    """Build random texts over a small alphabet with shuffled IDs; half contain a suffix of a shared passage."""
    rng = random.Random(5)
    passage = rng.choices(alphabet, k=60)

    def generate_noise():
        return rng.choices(alphabet, k=rng.randrange(40))

    return [
        (
            doc_id,
            separator.join(
                generate_noise()
                + passage[rng.randrange(30) :] * (doc_id % 2)
                + generate_noise()
            ),
        )
        for doc_id in rng.sample(range(-60, 60), 120)
    ]


@given(st.data())
@settings(deadline=None, max_examples=150)
def test_deep_shallow_suffix_ranks_match_naive_sort(data):
    fragments = data.draw(
        st.lists(st.binary(min_size=1, max_size=24), min_size=1, max_size=3)
    )
    text = b"".join(
        data.draw(st.lists(st.sampled_from(fragments), min_size=1, max_size=60))
    )
    depth = data.draw(st.integers(1, min(70, len(text))))
    starts = np.arange(len(text) - depth + 1)
    buckets = starts % data.draw(st.integers(1, 3))
    keys = [
        (bucket, text[start : start + depth]) for bucket, start in zip(buckets, starts)
    ]
    sorted_keys = sorted(keys)
    assert rank_suffixes(text, starts, buckets, depth).tolist() == [
        bisect_left(sorted_keys, key) for key in keys
    ]


@pytest.mark.parametrize("assert_match", [assert_bytes_match, assert_words_match])
@pytest.mark.parametrize(
    "documents",
    [make_edge_case_documents(), [(1, None), (2, "short")], []],
    ids=["odd", "short", "empty"],
)
def test_edge_case_rows(spark, assert_match, documents):
    assert_match(spark, documents)


def test_repeat_requires_minimum_length_within_one_document(spark):
    text = generate_text("bytes", 60).encode("ascii", "ignore").decode()
    halves = [(0, text[100:130]), (1, text[130:160])]
    excerpts = [(3, f"<{text[:49]}>"), (4, f"<{text[5:55]}>"), (5, text[60:110] * 2)]
    assert_bytes_match(spark, [*halves, (2, text), *excerpts])


def test_ignores_whitespace_when_matching_and_preserves_it_in_retained_text(spark):
    words = generate_text("words", 60).split()
    documents = [
        (1, " ".join(words)),
        (2, "a\n\nb " + "\t\n".join(words[3:53]) + "  c\n"),
        (3, " ".join(words[:49])),
    ]
    actual = {
        row.doc_id: row.kept
        for row in remove_repeated_passages(corpus(spark, documents)).collect()
    }
    assert actual == dict(documents) | {2: "a\n\nb c\n"}


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_results_are_independent_of_block_batch_and_bucket_sizes(
    spark, as_at_scale, crowd
):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        assert_bytes_match(
            spark,
            make_overlapping_documents("ab", ""),
            20,
            bucket_segments=crowd,
            block_bytes=500,
        )
        assert_words_match(
            spark,
            make_overlapping_documents(["a", "bb"], " "),
            10,
            subtree_suffixes=crowd,
            block_bytes=1000,
        )


def test_extends_prefixes_until_subtrees_fit_size_limit(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aaaaabcd", k=400)) for _ in range(20)]
    config = WindowConfig(WordUnits, 50, 15, crowd=20)
    segments_df = SegmentedCorpus.of(
        corpus(spark, list(enumerate(texts * 2))), config, 2000
    ).segments()
    sizes = [
        row["count"]
        for row in group_by_prefix(segments_df, config)
        .groupBy("group")
        .count()
        .collect()
    ]
    assert sum(sizes) > 30 * config.crowd
    assert max(sizes) <= config.crowd


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    documents = [
        (n, f"{generate_text(n, 9)} {generate_text('hot', 30)} {generate_text(-n, 9)}")
        for n in range(1, 601)
    ]
    segments_df = SegmentedCorpus.of(
        corpus(spark, documents), WindowConfig(ByteUnits, 50, 20, crowd=40), 50_000
    ).segments()
    assert (
        segments_df.groupBy("anchor").count().selectExpr("max(count)").first()[0] <= 40
    )


def test_delivers_messages_to_blocks_without_shuffling_text(spark, capsys):
    blocks = Blocks.of(declared(corpus(spark, [(1, "text")])))
    blocks.deliver(
        spark.range(3).toDF("block"),
        lambda rows, _: rows.select(["text"]),
        "text string",
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
