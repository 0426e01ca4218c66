"""Tests that grid edges match ``numpy.arange`` and block counts match a brute-force point-in-block check."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from fleetgrid.functions.grid import Steps
from fleetgrid.operators.blocks import BLOCK_COLUMNS, Grids, count_points_per_block
from fleetgrid.operators.listings import JSON_BRACKETS, TUPLE_BRACKETS, Listings
from fleetgrid.sources.stores import Store
from tests.support import frame, to_sorted_rows

POINTS_SCHEMA = "device string, lon double, lat double"


def brute_force_block_counts(points, steps):
    blocks = []
    for device in {point[0] for point in points}:
        lon, lat = np.array([point[1:] for point in points if point[0] == device]).T
        for i, b_lon in enumerate(np.arange(lon.min(), lon.max(), steps.lon)):
            for j, b_lat in enumerate(np.arange(lat.min(), lat.max(), steps.lat)):
                in_block = (
                    (b_lon <= lon)
                    & (lon < b_lon + steps.lon)
                    & (b_lat <= lat)
                    & (lat < b_lat + steps.lat)
                )
                blocks.append((device, i, j, b_lon, b_lat, in_block.sum()))
    return sorted(blocks)


def all_blocks(points_df, steps):
    grids = Grids.around(points_df, steps)
    return grids.all_blocks(grids.count(points_df)).select(*BLOCK_COLUMNS)


# Multiples of 0.01 fall on or near block edges, where floating-point rounding causes gaps and overlaps.
offsets = st.one_of(st.integers(0, 40).map(lambda n: n / 100), st.floats(0, 0.4))
base_coordinates = st.sampled_from([-128.2, -8.1, 1.0, 3.9, 12.3, 104.0])
tracks = st.tuples(
    base_coordinates,
    base_coordinates,
    st.lists(st.tuples(offsets, offsets), min_size=1, max_size=12),
)
step_sizes = st.sampled_from([0.01, 0.02, 0.03, 0.1, 0.25])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(tracks, min_size=10, max_size=30), step_sizes, step_sizes)
def test_block_counts_match_brute_force_for_any_fleet_and_steps(
    spark, fleet, lon_step, lat_step
):
    points = [
        (str(device), round(lon + east, 6), round(lat + north, 6))
        for device, (lon, lat, track_offsets) in enumerate(fleet)
        for east, north in track_offsets
    ]
    steps = Steps(lon_step, lat_step)
    assert to_sorted_rows(
        all_blocks(frame(spark, points, POINTS_SCHEMA), steps)
    ) == brute_force_block_counts(points, steps)


def test_rounding_can_assign_point_to_zero_or_two_blocks(spark):
    steps, points = Steps(0.03, 1), []
    for start in (1.0, 2.0, 4.0, 8.0):
        boundary_lons = [
            lon
            for edge in np.arange(start, 18, steps.lon)[1:]
            for lon in (edge, np.nextafter(edge, 0))
        ]
        points += [(str(start), lon, 5.0) for lon in (start, *boundary_lons)] + [
            (str(start), 18.01, 5.5)
        ]
    points_df = frame(spark, points, POINTS_SCHEMA)
    blocks_per_point_df = (
        Grids.around(points_df, steps)
        .locate(points_df)
        .groupBy("device", "lon")
        .agg(count("i").alias("blocks"))
    )
    assert {row.blocks for row in blocks_per_point_df.collect()} == {0, 1, 2}
    assert to_sorted_rows(all_blocks(points_df, steps)) == brute_force_block_counts(
        points, steps
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_empty_blocks_are_kept_and_upper_bound_is_exclusive(spark, partitions):
    points = [
        ("a", 10.0, 20.0),
        ("a", 10.1, 20.1),
        ("a", 11.0, 20.5),
        ("parked", 5.0, 5.0),
    ]
    assert to_sorted_rows(
        all_blocks(
            frame(spark, points, POINTS_SCHEMA).repartition(partitions),
            Steps(0.5, 0.25),
        )
    ) == [
        ("a", 0, 0, 10.0, 20.0, 2),
        ("a", 0, 1, 10.0, 20.25, 0),
        ("a", 1, 0, 10.5, 20.0, 0),
        ("a", 1, 1, 10.5, 20.25, 0),
    ]


def test_large_grid_is_generated_across_multiple_partitions(spark):
    rng = np.random.default_rng(0)
    points = [("a", *position) for position in rng.uniform(1, 4, (400, 2))]
    steps = Steps(0.01, 0.01)
    blocks_df = all_blocks(frame(spark, points, POINTS_SCHEMA), steps)
    assert to_sorted_rows(blocks_df) == brute_force_block_counts(points, steps)
    assert blocks_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("brackets", [JSON_BRACKETS, TUPLE_BRACKETS])
def test_listings_round_trip_to_original_blocks(spark, brackets):
    bounding_boxes = {
        "wide": (-1.5, 2, 1.4, 2.1),
        "tall": (3, 1e-5, 3.1, 2),
        "one": (7, 7, 7.1, 7.1),
        "flat": (1, 1, 9, 1),
    }
    points = [
        (device, *position)
        for device, box in bounding_boxes.items()
        for position in [box[:2]] * 10 + [box[2:]]
    ]
    points_df = frame(spark, points, POINTS_SCHEMA)
    steps = Steps(0.5, 0.25)
    grids = Grids.around(points_df, steps)
    listings = Listings.build(
        grids, grids.count(points_df), brackets, Store.scratch(spark, "strips")
    )
    assert (
        dict(to_sorted_rows(listings.documents().select("device", "blocks")))["flat"]
        == "[]"
    )
    assert to_sorted_rows(listings.blocks()) == brute_force_block_counts(points, steps)
    totals_df = listings.documents().drop("blocks")
    assert to_sorted_rows(totals_df) == [
        ("flat", 0, 0),
        ("one", 1, 11),
        ("tall", 8, 11),
        ("wide", 6, 11),
    ]


def test_serialization_preserves_block_indices_when_edges_coincide(spark):
    points_df = frame(
        spark, [("a", 1e15, 5.0), ("a", 1e15 + 0.125, 5.015)], POINTS_SCHEMA
    )
    steps = Steps(0.02, 0.01)
    grids = Grids.around(points_df, steps)
    listings = Listings.build(
        grids, grids.count(points_df), JSON_BRACKETS, Store.scratch(spark, "strips")
    )
    assert to_sorted_rows(listings.blocks().select("i", "j")) == [
        (i, j) for i in range(7) for j in range(2)
    ]


def test_sparse_count_handles_extreme_coordinates(spark):
    points_df = frame(
        spark,
        [
            ("a", 5.0, 5.0),
            ("a", 1e300, 1.7e308),
            ("b", -1.7e308, 5.0),
            ("b", 1.7e308, 6.0),
        ],
        POINTS_SCHEMA,
    )
    assert to_sorted_rows(count_points_per_block(points_df, Steps(0.02, 0.01))) == [
        ("a", 0, 0, 5.0, 5.0, 1)
    ]


@pytest.mark.parametrize("step", [0, -0.5, nan, inf, None, "1"])
def test_steps_must_be_positive_and_finite(step):
    for pair in ((step, 1), (1, step)):
        with pytest.raises(ValueError, match="positive and finite"):
            Steps(*pair)
