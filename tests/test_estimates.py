"""Tests that sketches, samples and heuristics stay within their error bounds of the exact result."""

import numpy as np
import pandas as pd
import pytest

from fleetgrid.operators.fixes import map_points
from fleetgrid.operators.simplify import downsample_tracks
from fleetgrid.operators.siting import cluster_sites
from fleetgrid.plans import estimates
from fleetgrid.plans.common_sql import ALL_POINTS
from fleetgrid.plans.maps import service_sites
from fleetgrid.plans.movement import simplify_tracks
from fleetgrid.sources.tables import TableReader
from tests.support import frame, query_points, to_sorted_rows, to_pandas


def test_approx_devices_per_tile_is_close_to_exact_counts(spark, data_dir):
    exact = query_points(
        data_dir,
        """
        WITH seen AS (
            SELECT CAST(floor(lon * 10) AS BIGINT) AS x, CAST(floor(lat * 10) AS BIGINT) AS y,
                   CAST(gps_time AS DATE) AS fix_date, device, count(*) AS ct
            FROM track_points GROUP BY ALL
        ),
        days AS (SELECT x, y, fix_date, sum(ct) AS ct, count(*) AS devices_day FROM seen GROUP BY ALL)
        SELECT days.*, count(DISTINCT device) AS devices_week
        FROM days JOIN seen ON seen.x = days.x AND seen.y = days.y AND days.fix_date - seen.fix_date BETWEEN 0 AND 6
        GROUP BY ALL
        """,
    )
    result = to_pandas(estimates.approx_devices_per_tile(spark, data_dir))
    joined = result.merge(exact, on=["x", "y", "fix_date"], suffixes=("", "_exact"))
    assert len(joined) == len(result) == len(exact)
    assert (joined.ct == joined.ct_exact).all()
    for name in ("devices_day", "devices_week"):
        expected = joined[f"{name}_exact"]
        assert ((joined[name] - expected).abs() <= np.maximum(0.05 * expected, 1)).all()
        assert (joined[name] >= 1).all()


def test_core_box_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    points_by_device = query_points(
        data_dir, "SELECT device, lon, lat FROM points", ALL_POINTS
    ).groupby("device")
    result = estimates.approx_core_boxes(spark, data_dir).collect()
    assert sorted(row.device for row in result) == sorted(points_by_device.groups)
    for row in result:
        device_points = points_by_device.get_group(row.device)
        assert row.points == len(device_points)
        for axis in ("lon", "lat"):
            for name, quantile in (("lo", 0.05), ("mid", 0.5), ("hi", 0.95)):
                value = row[f"{name}_{axis}"]
                target_rank = quantile * len(device_points)
                tolerance = 0.005 * len(device_points) + 1
                first_rank = (device_points[axis] < value).sum() + 1
                last_rank = (device_points[axis] <= value).sum()
                assert (
                    first_rank <= last_rank
                    and first_rank <= target_rank + tolerance
                    and last_rank >= target_rank - tolerance
                )


def test_heavy_spots_match_exact_heavy_hitters(spark, data_dir):
    exact = query_points(
        data_dir,
        """
        SELECT floor(lon * 1000), floor(lat * 1000), count(*) AS ct, (SELECT count(*) FROM map_points) AS total
        FROM map_points GROUP BY 1, 2 HAVING ct * 2000 >= total
        """,
        ALL_POINTS,
    )
    assert to_sorted_rows(estimates.approx_heavy_spots(spark, data_dir)) == sorted(
        exact.itertuples(index=False, name=None)
    )


def check_nearest_profiles(spark, data_dir):
    counts = query_points(
        data_dir,
        "SELECT device, x || ',' || y AS cell, count(*) AS ct FROM map_points GROUP BY ALL",
    )
    profiles = (
        counts.pivot(index="device", columns="cell", values="ct")
        .fillna(0)
        .astype(float)
    )
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)

    result = to_pandas(estimates.approx_nearest_profiles(spark, data_dir))
    expected_cosines = cosines[
        profiles.index.get_indexer(result.device),
        profiles.index.get_indexer(result.neighbour),
    ]
    assert np.allclose(result.cosine, expected_cosines) and (expected_cosines > 0).all()
    assert (
        not result.duplicated(["device", "neighbour"]).any()
        and (result.groupby("device").size() <= 3).all()
    )
    assert set(result.device) == set(profiles.index[cosines.any(axis=1)])
    assert result.cosine.sum() >= 0.95 * np.sort(cosines)[:, -3:].sum()


def test_nearest_profiles_are_close_to_exact_top_k(spark, data_dir):
    check_nearest_profiles(spark, data_dir)


def test_nearest_profiles_are_close_to_exact_top_k_on_large_dataset(spark, large_dir):
    check_nearest_profiles(spark, large_dir)


def test_samples_have_expected_size_and_no_temporal_bias(spark, data_dir):
    population = query_points(
        data_dir,
        """
        SELECT doc_id, device, lon, lat, count(*) OVER (PARTITION BY device) AS n,
               row_number() OVER (PARTITION BY device ORDER BY doc_id) <= n / 2 AS is_early
        FROM map_points
        """,
    )
    result = to_pandas(estimates.sample_device_points(spark, data_dir))
    sampled = result.merge(
        population, on=["doc_id", "device", "lon", "lat"], validate="1:1"
    )
    assert len(sampled) == len(result)
    assert (
        sampled.groupby("device").size().to_dict()
        == population.groupby("device").size().clip(upper=50).to_dict()
    )
    assert np.allclose(sampled.weight, sampled.n / sampled.n.clip(upper=50))
    large_strata = sampled[sampled.n > 100]
    assert (
        abs(large_strata.is_early.sum() - len(large_strata) / 2)
        <= 0.01 * len(large_strata) + 2 * len(large_strata) ** 0.5
    )


def test_samples_are_independent_of_input_order(spark, small_dir):
    points_df = map_points(TableReader(spark, small_dir).flat_fixes())
    shuffled_df = points_df.repartition(7, "lat").sortWithinPartitions("lon")
    assert to_sorted_rows(
        estimates.sample_per_device(shuffled_df, 50)
    ) == to_sorted_rows(estimates.sample_per_device(points_df, 50))


def distances_to_segment(path, first, last):
    start = path[first]
    chord = path[last] - path[first]
    offsets = path[first + 1 : last] - start
    projections = (
        np.clip(offsets @ chord / (chord @ chord), 0, 1)
        if chord.any()
        else np.zeros(len(offsets))
    )
    return np.hypot(*(offsets - np.outer(projections, chord)).T)


def count_douglas_peucker_points(path, first, last, tolerance):
    """Count the points that recursive Douglas-Peucker retains strictly between ``first`` and ``last``."""
    distances = distances_to_segment(path, first, last)
    if not len(distances) or distances.max() <= tolerance:
        return 0
    split = first + 1 + distances.argmax()
    return (
        1
        + count_douglas_peucker_points(path, first, split, tolerance)
        + count_douglas_peucker_points(path, split, last, tolerance)
    )


def test_simplified_tracks_meet_tolerance_and_point_count_bounds(spark, data_dir):
    points = query_points(
        data_dir, "SELECT *, CAST(gps_time AS DATE) AS fix_date FROM track_points"
    )
    tracks = points.sort_values(["micros", "doc_id"]).groupby(["device", "fix_date"])
    result = to_pandas(simplify_tracks(spark, data_dir))
    assert len(result) == tracks.ngroups
    reference_count = 0
    for row in result.itertuples():
        track = tracks.get_group((row.device, row.fix_date))
        path, kept_indices = track[["lon", "lat"]].to_numpy(), pd.Index(
            track.doc_id
        ).get_indexer(row.kept_doc_ids)
        assert (
            row.points == len(path)
            and kept_indices[0] == 0
            and kept_indices[-1] == len(path) - 1
            and (np.diff(kept_indices) > 0).all()
        )
        assert all(
            (distances_to_segment(path, a, b) <= 0.0005).all()
            for a, b in zip(kept_indices, kept_indices[1:])
        )
        reference_count += min(len(path), 2) + count_douglas_peucker_points(
            path, 0, len(path) - 1, 0.0005
        )
    assert sum(map(len, result.kept_doc_ids)) <= 1.02 * reference_count


def make_track(spark, num_points, lon, lat):
    columns = (
        "'a' AS device",
        "id AS doc_id",
        "timestamp_seconds(id) AS gps_time",
        f"{lon} AS lon",
        f"{lat} AS lat",
    )
    return spark.range(num_points).selectExpr(*columns)


@pytest.mark.parametrize("lon", ["5D", "5D + id / 1e4"], ids=["parked", "straight"])
def test_long_collinear_track_simplifies_to_endpoints(spark, lon):
    simplified_df = downsample_tracks(
        make_track(spark, 60_001, lon, "5D"), ["device"], tolerance=0.0005
    )
    assert to_sorted_rows(simplified_df) == [("a", 60_001, (0, 60_000))]


def test_simplification_is_unchanged_when_track_is_split_across_tasks(
    spark, as_at_scale
):
    track_df = make_track(
        spark, 400, "5D + id / 1e3", "5D + sin(id / 30) * (1 + id / 700) / 50"
    )
    split_rows, unsplit_rows = (
        to_sorted_rows(downsample_tracks(track_df, ["device"], 0.0005, max_points))
        for max_points in (120, 400)
    )
    assert split_rows == unsplit_rows and 20 < len(unsplit_rows[0][2]) < 100


def test_service_sites_converge_and_beat_farthest_first_baseline(spark, data_dir):
    cells = query_points(
        data_dir,
        "SELECT x, y, count(DISTINCT device) AS devices FROM map_points GROUP BY ALL",
    )
    result = to_pandas(service_sites(spark, data_dir)).sort_values(["x", "y"])
    assert (
        result[cells.columns].to_numpy().tolist()
        == cells.sort_values(["x", "y"]).to_numpy().tolist()
    )
    assert result.site_no.nunique() == min(12, len(cells))
    for _, members in result.groupby("site_no"):
        centroid = np.average(members[["x", "y"]], 0, members.devices)
        assert np.allclose(members[["site_x", "site_y"]], centroid, rtol=1e-12)
    if cells.empty:
        return

    coords = result[["x", "y"]].to_numpy()
    weights = result.devices.to_numpy()
    assigned_sites = result[["site_x", "site_y"]]

    def min_squared_distances(sites):
        return ((coords[:, None] - np.array(sites)) ** 2).sum(axis=2).min(axis=1)

    baseline_sites = [coords[weights.argmax()]]
    while len(baseline_sites) < 12:
        baseline_sites.append(coords[min_squared_distances(baseline_sites).argmax()])
    cost = weights @ ((coords - assigned_sites.to_numpy()) ** 2).sum(axis=1)
    assert (
        weights @ min_squared_distances(assigned_sites.drop_duplicates()) >= 0.99 * cost
    )
    assert cost <= weights @ min_squared_distances(baseline_sites)


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_cells_than_sites_yields_one_site_per_cell(spark, count):
    cells_df = frame(
        spark,
        [(5 * i, -i, 2) for i in range(count)],
        "x bigint, y bigint, devices bigint",
    )
    result = cluster_sites(cells_df, "devices", sites=12).collect()
    assert len({row.site_no for row in result}) == count
    assert all((row.site_x, row.site_y) == (row.x, row.y) for row in result)
