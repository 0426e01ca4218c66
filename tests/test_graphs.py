"""Tests that connected components, PageRank, shortest paths and density clustering match reference implementations."""

import heapq
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from fleetgrid.functions.geo import encode_square_id, decode_square_id
from fleetgrid.operators.density import dense_places
from fleetgrid.operators.graphs import connected_components
from fleetgrid.operators.routes import assign_cell_regions, compute_shortest_paths
from fleetgrid.plans.common_sql import TRACK
from fleetgrid.plans.habits import parking_places
from fleetgrid.plans.network import cell_importance, travel_times
from fleetgrid.session import temporary_settings
from fleetgrid.sources.scratch import stage
from tests.support import (
    find_connected_components,
    frame,
    query_points,
    haversine_metres,
    to_sorted_rows,
)

DEGREES_PER_METRE = 1 / 111_194.93
STATIONARY_POINTS_SCHEMA = "doc_id bigint, device string, lon double, lat double"


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_of_long_chain_star_and_loops(spark, batch_rows):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 9000), 500)
    edges = [
        *zip(chain, chain[1:]),
        *[(0, leaf) for leaf in range(1, 300)],
        (-5, -6),
        (-6, -5),
        (-9, -9),
    ]
    # Tiny Arrow batches simulate a large graph, where each task sees only a fraction of the edges at a time.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in members) == [
        [-6, -5],
        list(range(300)),
        sorted(chain),
    ]


def load_visits(data_dir):
    visits = query_points(
        data_dir,
        f"""
        WITH visits AS (FROM track_points {TRACK} QUALIFY lag([x, y]) OVER track IS DISTINCT FROM [x, y])
        SELECT device, x, y, lag(x, 1, x) OVER track AS from_x, lag(y, 1, y) OVER track AS from_y,
               micros - lag(micros, 1, micros) OVER track AS took
        FROM visits {TRACK}
        """,
    )
    return visits.assign(
        cell=list(zip(visits.x, visits.y)),
        origin=list(zip(visits.from_x, visits.from_y)),
    )


def test_cell_importance_matches_power_iteration(spark, data_dir):
    visits = load_visits(data_dir)
    cell_index = {cell: i for i, cell in enumerate(sorted(set(visits.cell)))}
    weights = np.zeros((len(cell_index), len(cell_index)))
    for _, origin, cell in set(zip(visits.device, visits.origin, visits.cell)):
        weights[cell_index[origin], cell_index[cell]] += origin != cell
    weights[~weights.any(axis=1)] = 1
    uniform = scores = np.ones(len(cell_index)) / max(len(cell_index), 1)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * (scores / weights.sum(axis=1)) @ weights

    result = to_sorted_rows(cell_importance(spark, data_dir))
    assert [(x, y) for x, y, _ in result] == list(cell_index)
    assert [score for _, _, score in result] == pytest.approx(scores.tolist(), rel=1e-9)


def dijkstra(edges, sources):
    distances = {}
    queue = [(0, source) for source in sources]
    adjacency = {}
    for (a, b), cost in edges.items():
        adjacency.setdefault(a, []).append((b, cost))
    while queue:
        distance, cell = heapq.heappop(queue)
        if cell not in distances:
            distances[cell] = distance
            for target, cost in adjacency.get(cell, []):
                heapq.heappush(queue, (distance + cost, target))
    return distances


def test_travel_times_match_dijkstra(spark, data_dir):
    visits = load_visits(data_dir)
    durations_by_edge = (
        visits[visits.took.between(1e6, 600e6)].groupby(["origin", "cell"]).took
    )
    edges = {
        edge: sorted(durations)[(len(durations) - 1) // 2]
        for edge, durations in durations_by_edge
    }
    device_counts = visits.groupby("cell").device.nunique().to_dict()
    distances = dijkstra(
        edges, sorted(device_counts, key=lambda cell: (-device_counts[cell], cell))[:1]
    )
    assert to_sorted_rows(travel_times(spark, data_dir)) == sorted(
        (*cell, micros / 1e6) for cell, micros in distances.items()
    )


def test_shortest_paths_across_many_regions_match_dijkstra(spark):
    rng = random.Random(0)
    cells = [(x, y) for x in range(-6, 6) for y in range(-6, 6)]
    offsets = ((0, 1), (1, 0), (0, -1), (-1, 0))
    grid_edges = [((x, y), (x + dx, y + dy)) for x, y in cells for dx, dy in offsets]
    edges = {edge: rng.choice((1, 2, 90)) for edge in grid_edges if rng.random() < 0.8}
    raw_edges_df = frame(
        spark,
        [(*a, *b, cost) for (a, b), cost in edges.items()],
        "x long, y long, u long, v long, cost long",
    )
    edges_df = raw_edges_df.select(
        encode_square_id().alias("a"), encode_square_id("u", "v").alias("b"), "cost"
    )
    source_df = frame(spark, [(0, 0)], "x long, y long").select(
        encode_square_id().alias("cell")
    )
    distances_df = compute_shortest_paths(edges_df, source_df, region_cells=4)
    expected = sorted(
        (*cell, distance) for cell, distance in dijkstra(edges, [(0, 0)]).items()
    )
    assert (
        len(expected) > 100
        and to_sorted_rows(distances_df.select(*decode_square_id("cell"), "cost"))
        == expected
    )


def test_dense_grid_is_partitioned_into_balanced_regions(spark, as_at_scale):
    grid_df = spark.range(1600).selectExpr(
        "id DIV 40 AS x", "id % 40 AS y", "id % 40 + 1 AS v"
    )
    edges = stage(
        grid_df.select(
            encode_square_id().alias("a"), encode_square_id("x", "v").alias("b")
        )
    )
    assert (
        to_sorted_rows(
            assign_cell_regions(edges, region_cells=256)
            .groupBy("region")
            .count()
            .select("count")
        )
        == [(200,)] * 8
    )


def assert_places_match_brute_force(result, stationary_points):
    expected = []
    for device in {point[1] for point in stationary_points}:
        doc_ids, _, lon, lat = map(
            np.array, zip(*[point for point in stationary_points if point[1] == device])
        )
        is_near = haversine_metres(lon[:, None], lat[:, None], lon, lat) <= 50
        is_core = is_near.sum(axis=1) >= 5
        for members in find_connected_components(
            np.flatnonzero(is_core), np.argwhere(is_near & is_core & is_core[:, None])
        ):
            expected.append(
                (
                    doc_ids[members].min(),
                    device,
                    len(members),
                    lon[members].mean(),
                    lat[members].mean(),
                )
            )
    approx = partial(pytest.approx, abs=1e-9)
    assert to_sorted_rows(result) == [
        (*place, approx(lon), approx(lat)) for *place, lon, lat in sorted(expected)
    ]


def test_parking_places_match_brute_force_clustering(spark, data_dir):
    stationary_points = query_points(
        data_dir, "SELECT doc_id, device, lon, lat FROM map_points WHERE speed_kmh = 0"
    )
    assert_places_match_brute_force(
        parking_places(spark, data_dir), list(stationary_points.itertuples(index=False))
    )


def test_grid_based_clustering_matches_brute_force(spark, data_dir):
    stationary_points = query_points(
        data_dir, "SELECT doc_id, device, lon, lat FROM map_points WHERE speed_kmh = 0"
    )
    rows = list(stationary_points.itertuples(index=False))
    assert_places_match_brute_force(
        dense_places(frame(spark, rows, STATIONARY_POINTS_SCHEMA), 50, 5, task_spots=0),
        rows,
    )


@pytest.mark.parametrize("task_spots", [0, 1000])
def test_dense_clusters_merge_only_when_gap_is_within_radius(spark, task_spots):
    rng = random.Random(0)
    stationary_points = []
    for gap in (49.0, 49.7, 49.95, 50.05):
        for centre in (0, gap + 10):
            for _ in range(250):
                angle = rng.uniform(0, 2 * np.pi)
                east = 0.6 * centre + 5 * np.cos(angle)
                north = 0.8 * centre + 5 * np.sin(angle)
                lon = 20 + east * DEGREES_PER_METRE / np.cos(np.radians(10))
                lat = 10 + north * DEGREES_PER_METRE
                stationary_points.append(
                    (len(stationary_points), f"gap {gap}", lon, lat)
                )
    places_df = dense_places(
        frame(spark, stationary_points, STATIONARY_POINTS_SCHEMA), 50, 5, task_spots
    )
    assert_places_match_brute_force(places_df, stationary_points)
    assert places_df.count() == 5
