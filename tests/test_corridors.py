"""Test that frequent route mining is exact for any route length and does not shuffle every subpath."""

import random
from collections import defaultdict

import pytest

from fleetgrid.operators.corridors import mine_closed_routes
from fleetgrid.sources.scratch import stage
from tests.support import frame, to_sorted_rows, measure_shuffle_bytes


def compute_routes(spark, trips, *thresholds):
    cells = [
        (device, trip, cell)
        for trip, (device, path) in enumerate(trips)
        for cell in path
    ]
    rows = [
        (device, trip, position, cell)
        for position, (device, trip, cell) in enumerate(cells)
    ]
    routes_df = mine_closed_routes(
        frame(spark, rows, "device int, trip bigint, place bigint, cell bigint"),
        *thresholds
    )
    return routes_df.selectExpr(
        "array_join(cast(route AS array<string>), ' ') AS route", "devices", "trips"
    )


def brute_force_routes(trips, min_devices, min_cells):
    trips_by_route = defaultdict(set)
    for trip, (device, path) in enumerate(trips):
        for start in range(len(path)):
            for stop in range(start + min_cells, len(path) + 1):
                trips_by_route[tuple(path[start:stop])].add((device, trip))
    device_counts = {
        route: len(dict(device_trips)) for route, device_trips in trips_by_route.items()
    }
    subsumed = {
        (subpath, count)
        for route, count in device_counts.items()
        for subpath in (route[1:], route[:-1])
    }
    return sorted(
        (" ".join(map(str, route)), count, len(trips_by_route[route]))
        for route, count in device_counts.items()
        if count >= min_devices and (route, count) not in subsumed
    )


def test_positions_are_not_materialized_for_every_route_length(spark, monkeypatch):
    def stage_spy(df, **metrics):
        staged_tables.append(stage(df, **metrics))
        return staged_tables[-1]

    staged_tables, rng = [], random.Random(0)
    monkeypatch.setattr("fleetgrid.operators.corridors.stage", stage_spy)
    streets = [rng.sample(range(10**9), 15) for _ in range(200)]
    trips = [(device, street) for street in streets for device in range(5)]
    assert to_sorted_rows(compute_routes(spark, trips, 5)) == brute_force_routes(
        trips, 5, 1
    )
    assert sum(table.rows for table in staged_tables) < sum(
        len(street) for _, street in trips
    )


def test_shared_road_shuffle_size_scales_with_cells_not_subpaths(spark):
    road = random.Random(0).sample(range(10**9), 60)
    trips = [(device, road) for device in range(100)]
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_routes(spark, trips, 5)
    )
    assert rows == [(" ".join(map(str, road)), 100, 100)]
    assert shuffle_bytes < 300 * len(road) * len(trips)


@pytest.mark.parametrize(("min_cells", "is_crowded"), [(1, False), (3, True)])
def test_long_and_cyclic_routes_match_brute_force(
    spark, request, min_cells, is_crowded
):
    if is_crowded:
        request.getfixturevalue("as_at_scale")
    rng = random.Random(0)
    road = list(range(100, 190))
    trips = [
        (rng.randrange(7), road[rng.randrange(12) : rng.randrange(60, 91)])
        for _ in range(12)
    ]
    trips += [(7, road[10:26]), (8, road[10:27]), (9, road[12:76])]
    trips += [(device, [1, 2] * rng.randint(5, 45)) for device in range(6)]
    trips += [
        (rng.randrange(9), rng.choices(range(3), k=rng.randint(1, 20)))
        for _ in range(60)
    ]
    assert to_sorted_rows(
        compute_routes(spark, trips, 3, min_cells)
    ) == brute_force_routes(trips, 3, min_cells)
