"""Tests that the footprint similarity join finds all pairs under any partitioning without shuffling non-matches."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from fleetgrid.operators import overlap
from fleetgrid.sources.scratch import stage
from tests.support import frame, to_sorted_rows, measure_shuffle_bytes


def compute_similar_pairs(spark, footprints, threshold):
    rows = [
        (holder_id, *square)
        for holder_id, squares in enumerate(footprints)
        for square in squares
    ]
    pairs_df = overlap.find_similar_footprints(
        stage(frame(spark, rows, "holder int, x bigint, y bigint")), threshold, 1
    )
    return pairs_df.selectExpr("least(a, b)", "greatest(a, b)", "shared", "combined")


def brute_force_similar_pairs(footprints, threshold):
    return [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(enumerate(footprints), 2)
        if len(left & right) >= threshold * len(left | right)
    ]


def test_shuffle_size_scales_with_input_rows_not_candidate_pairs(spark):
    rng = random.Random(0)
    footprints = [{(x, 0) for x in rng.sample(range(60), 30)} for _ in range(1000)]
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_similar_pairs(spark, footprints, Fraction(3, 5))
    )
    assert rows and rows == brute_force_similar_pairs(footprints, Fraction(3, 5))
    assert shuffle_bytes < 40 * sum(map(len, footprints))


@pytest.mark.parametrize(
    ("threshold", "most_listed"), [(Fraction(3, 5), 20), (Fraction(1, 3), 100)]
)
def test_each_pair_is_found_once_across_areas_blocks_and_sizes(
    spark, as_at_scale, monkeypatch, threshold, most_listed
):
    monkeypatch.setattr(overlap, "_MAX_LISTED_SQUARES", most_listed)
    rng = random.Random(1)
    shared_squares = [(x, y) for x in range(-3, 3) for y in range(-2, 3)]
    footprints = [
        {*rng.sample(shared_squares, rng.randint(0, 30)), (100 + holder_id, 0)}
        for holder_id in range(60)
    ]
    footprints += footprints[:5]
    assert to_sorted_rows(
        compute_similar_pairs(spark, footprints, threshold)
    ) == brute_force_similar_pairs(footprints, threshold)
