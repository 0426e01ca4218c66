"""Tests that the models return the expected rows for any input and beat simple baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from fleetgrid.models.new_cells import recommend_cells
from fleetgrid.models.next_cell import fit_predict_next_cells, predict_next_cell
from fleetgrid.models.periods import TRAINING_END, TRAINING_START
from fleetgrid.models.segments import segment_devices
from fleetgrid.models.tile_load import forecast_loads, forecast_tile_load
from fleetgrid.models.trip_duration import predict_trip_duration
from fleetgrid.models.unusual_days import unusual_device_days
from fleetgrid.models.vehicle_use import classify_vehicle_use
from fleetgrid.operators.fixes import track_points
from fleetgrid.models.watched_days import flag_watched_days
from fleetgrid.plans.common_sql import TRACK
from fleetgrid.plans.movement_sql import DEVICE_TRIPS
from fleetgrid.sources.tables import TableReader
from tests.support import (
    at,
    make_flat_document,
    query_points,
    to_sorted_rows,
    connect_duckdb,
    to_pandas,
    write_tables,
)

DAY = 86_400


def have_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str]) -> bool:
    return sorted(left[columns].itertuples(index=False)) == sorted(
        right[columns].itertuples(index=False)
    )


def load_transitions(data_dir):
    return query_points(
        data_dir,
        f"""
        WITH visits AS (FROM track_points {TRACK} QUALIFY lag([x, y]) OVER track IS DISTINCT FROM [x, y])
        SELECT doc_id, device, x, y, gps_time, lead(x) OVER track AS next_x, lead(y) OVER track AS next_y,
               lead(gps_time) OVER track AS next_time
        FROM visits {TRACK} QUALIFY next_x IS NOT NULL
        """,
    )


def test_next_cell_is_predicted_for_every_holdout_transition(spark, data_dir):
    transitions = load_transitions(data_dir)
    result = to_pandas(predict_next_cell(spark, data_dir))
    assert have_same_rows(
        result,
        transitions[transitions.gps_time >= TRAINING_END],
        ["doc_id", "device", "x", "y", "next_x", "next_y"],
    )
    assert result.notna().all(axis=None)


def next_cell_lift(spark, data_dir):
    transitions = load_transitions(data_dir)
    result = to_pandas(predict_next_cell(spark, data_dir))
    training_counts = (
        transitions[transitions.next_time < TRAINING_END]
        .groupby(["x", "y", "next_x", "next_y"], as_index=False)
        .size()
    )
    most_frequent = training_counts.sort_values(
        "size", ascending=False, kind="stable"
    ).drop_duplicates(["x", "y"])
    return len(result.query("pred_x == next_x and pred_y == next_y")) / len(
        result.merge(most_frequent)
    )


def test_next_cell_beats_most_frequent_successor_baseline(spark, small_dir):
    assert next_cell_lift(spark, small_dir) >= 1.2


def test_next_cell_does_not_leak_future_data(spark, small_dir):
    points_df = track_points(TableReader(spark, small_dir).flat_fixes())
    truncated_result = fit_predict_next_cells(
        points_df.where(col("gps_time") < lit(at(11 * DAY))), TRAINING_END
    )
    assert (
        set()
        < set(to_sorted_rows(truncated_result))
        < set(to_sorted_rows(fit_predict_next_cells(points_df, TRAINING_END)))
    )


def load_labels(data_dir):
    return query_points(
        data_dir,
        """
        SELECT device, arg_max(vehicle_use, binding_id) AS label,
               label IS NOT NULL AND right(device, 1) NOT IN ('0', '5') AS is_training
        FROM (SELECT DISTINCT device FROM track_points) LEFT JOIN device_owners ON devicecode = device
        GROUP BY device
        """,
    )


def test_unlabelled_and_held_out_devices_are_assigned_a_known_class(spark, data_dir):
    devices = load_labels(data_dir)
    result = to_pandas(classify_vehicle_use(spark, data_dir))
    assert have_same_rows(result, devices[~devices.is_training], ["device", "label"])
    assert set(result.predicted) <= set(devices.label[devices.is_training])


@pytest.mark.parametrize("declared", [None, "taxi"])
def test_vehicle_use_handles_zero_or_one_training_label(spark, tmp_path, declared):
    documents = [
        make_flat_document(1, "a1", 5.0, 5.0),
        make_flat_document(2, "b5", 6.0, 6.0),
    ]
    data_dir = write_tables(
        tmp_path,
        device_data=documents,
        device_owners=[(1, "a1", 1, None, None, declared)],
    )
    assert to_sorted_rows(classify_vehicle_use(spark, data_dir))[-1] == (
        "b5",
        None,
        declared,
    )


def vehicle_use_gain(spark, data_dir):
    devices = load_labels(data_dir)
    result = to_pandas(classify_vehicle_use(spark, data_dir)).dropna()
    majority_class = devices.label[devices.is_training].mode()[0]
    return (result.label == result.predicted).mean() - (
        result.label == majority_class
    ).mean()


def test_vehicle_use_beats_majority_class_baseline(spark, large_dir):
    assert vehicle_use_gain(spark, large_dir) >= 0.3


def forecast_error_ratio(spark, data_dir):
    loads = query_points(
        data_dir,
        """
        SELECT CAST(floor(lon * 10) AS BIGINT) AS x, CAST(floor(lat * 10) AS BIGINT) AS y,
               date_trunc('hour', gps_time) AS hour_start, count(DISTINCT device) AS devices
        FROM track_points GROUP BY ALL
        """,
    )
    training = loads[
        (loads.hour_start >= TRAINING_START) & (loads.hour_start < TRAINING_END)
    ]
    mean_loads = (
        (training.groupby(["x", "y"]).devices.sum() / 240).rename("level").reset_index()
    )
    result = to_pandas(forecast_tile_load(spark, data_dir))
    assert (
        len(result) == 96 * len(mean_loads)
        and not result.duplicated(["x", "y", "hour_start"]).any()
    )
    assert result.hour_start.isin(
        pd.date_range(TRAINING_END, periods=96, freq="h")
    ).all()
    joined = (
        result.merge(mean_loads, how="left")
        .merge(loads, how="left")
        .fillna({"devices": 0})
    )
    assert joined.level.notna().all() and (joined.actual == joined.devices).all()
    assert (np.isfinite(joined.forecast) & (joined.forecast >= 0)).all()
    return np.linalg.norm(joined.forecast - joined.actual) / (
        np.linalg.norm(joined.level - joined.actual) or 1
    )


def test_forecast_is_not_much_worse_than_mean_baseline(spark, data_dir):
    assert forecast_error_ratio(spark, data_dir) <= 1.15


def test_forecast_beats_mean_baseline_on_large_dataset(spark, large_dir):
    assert forecast_error_ratio(spark, large_dir) <= 0.8


def test_forecast_does_not_leak_future_data(spark, small_dir):
    points_df = track_points(TableReader(spark, small_dir).flat_fixes())
    without_holdout, with_holdout = (
        to_sorted_rows(
            forecast_loads(input_df, TRAINING_START, TRAINING_END, 24).drop("actual")
        )
        for input_df in (
            points_df.where(col("gps_time") < lit(TRAINING_END)),
            points_df,
        )
    )
    assert without_holdout == with_holdout


def recommendation_gain(spark, data_dir):
    points = query_points(data_dir, "SELECT device, x, y, gps_time FROM track_points")
    points["cell"] = list(zip(points.x, points.y))
    training = points[points.gps_time < TRAINING_END]
    holdout = points[points.gps_time >= TRAINING_END]
    device_counts = training.groupby("cell").device.nunique().to_dict()
    popular_cells = sorted(device_counts, key=lambda cell: (-device_counts[cell], cell))
    holdout_cells = holdout.groupby("device").cell.agg(set).to_dict()
    recommendations = {}
    for device, rank, x, y in to_sorted_rows(recommend_cells(spark, data_dir)):
        recommendations.setdefault(device, []).append((x, y))
        assert rank == len(recommendations[device])

    gains = []
    for device, visited in training.groupby("device").cell.agg(set).items():
        candidates = [cell for cell in popular_cells if cell not in visited]
        recommended = recommendations.pop(device, [])
        assert (
            len(set(recommended) & set(candidates))
            == len(recommended)
            == min(5, len(candidates))
        )
        if new_cells := holdout_cells.get(device, set()).intersection(candidates):
            gains.append(
                bool(new_cells.intersection(recommended))
                - bool(new_cells.intersection(candidates[:5]))
            )
    assert not recommendations
    return sum(gains) / max(len(gains), 1)


def test_recommendations_are_unvisited_and_no_worse_than_popularity_baseline(
    spark, data_dir
):
    assert recommendation_gain(spark, data_dir) >= 0


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    assert recommendation_gain(spark, large_dir) >= 0.2


def load_trips(data_dir):
    trips = connect_duckdb(data_dir).sql(DEVICE_TRIPS).df()
    return trips.assign(
        actual_seconds=(trips.ended_at - trips.started_at).dt.total_seconds()
    )


def test_duration_is_predicted_for_every_holdout_trip(spark, data_dir):
    trips = load_trips(data_dir)
    result = to_pandas(predict_trip_duration(spark, data_dir))
    assert have_same_rows(
        result,
        trips[trips.started_at >= TRAINING_END],
        ["first_doc_id", "device", "actual_seconds"],
    )
    assert (
        np.isfinite(result.predicted_seconds) & (result.predicted_seconds >= 0)
    ).all()


def duration_error_ratio(spark, data_dir):
    trips = load_trips(data_dir)
    result = to_pandas(predict_trip_duration(spark, data_dir))
    median = trips.actual_seconds[trips.ended_at < TRAINING_END].median()
    return (result.predicted_seconds - result.actual_seconds).abs().sum() / (
        median - result.actual_seconds
    ).abs().sum()


def test_trip_duration_beats_median_baseline(spark, small_dir):
    assert duration_error_ratio(spark, small_dir) <= 0.65


def segment_unexplained_variance(spark, data_dir):
    query = "SELECT device, hour(gps_time) AS hour FROM track_points WHERE speed_kmh BETWEEN 5 AND 300"
    moving_points = query_points(data_dir, query)
    counts = pd.crosstab(moving_points.device, moving_points.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    result = to_pandas(segment_devices(spark, data_dir)).set_index("device")
    assert (
        result.moving.to_dict() == counts.sum(axis=1).to_dict()
        and result.segment.between(0, 4).all()
    )
    if result.empty:
        return 0
    profiles = counts.div(counts.sum(axis=1), axis=0).loc[result.index]
    centroids = profiles.groupby(result.segment).mean()
    residuals = profiles.to_numpy() - centroids.loc[result.segment].to_numpy()
    assert np.allclose(result.distance, np.linalg.norm(residuals, axis=1))
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.isclose(result.distance, min_distances).mean() >= 0.95
    return (result.distance**2).sum() / (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segments_explain_sufficient_variance(spark, data_dir):
    assert segment_unexplained_variance(spark, data_dir) <= 0.75


def test_every_device_day_is_scored(spark, data_dir):
    query = "SELECT device, CAST(gps_time AS DATE) AS fix_date, count(*) AS points FROM track_points GROUP BY ALL"
    device_days = query_points(data_dir, query)
    result = to_pandas(unusual_device_days(spark, data_dir))
    assert have_same_rows(result, device_days, ["device", "fix_date", "points"])
    assert (
        result.new_block_share.between(0, 1).all()
        and result.new_hour_share.between(0, 1).all()
    )
    assert result.is_unusual.sum() <= 0.05 * len(result)


def test_flags_night_trip_but_not_roaming_taxi_or_gps_outlier(spark, tmp_path):
    def make_trip(device, day, hour, lon):
        return [
            (device, lon + minute / 100, 18.0, day * DAY + hour * 3600 + minute * 60)
            for minute in range(12)
        ]

    fixes = [
        fix
        for day in range(10)
        for device in ("stolen", "glitch")
        for fix in make_trip(device, day, 8, 12.0)
    ]
    fixes += [
        fix for day in range(10) for fix in make_trip("taxi", day, 2 * day, 12.0 + day)
    ]
    fixes += [
        *make_trip("stolen", 6, 2, 14.0),
        ("glitch", 13.0, 19.0, 4 * DAY + 8 * 3600),
    ]
    documents = [
        make_flat_document(doc_id, *fix, speed=50.0) for doc_id, fix in enumerate(fixes)
    ]
    flagged_df = unusual_device_days(
        spark, write_tables(tmp_path, device_data=documents)
    ).where("is_unusual")
    assert to_sorted_rows(flagged_df.select("device", "fix_date")) == [
        ("stolen", at(6 * DAY).date())
    ]


def test_misuse_detection_meets_recall_and_precision_on_held_out_vehicles(
    spark, large_dir
):
    result = to_pandas(flag_watched_days(spark, large_dir))
    assert (
        not result.duplicated(["device", "fix_date"]).any()
        and result.risk.between(0, 1).all()
    )
    labelled_holdout = result[result.held_out & result.verdict.notna()]
    was_misused = labelled_holdout.verdict != "normal"
    assert (
        labelled_holdout.is_suspect[was_misused].mean() > 0.5
        and was_misused[labelled_holdout.is_suspect].mean() > 0.7
    )


def test_watched_day_risk_is_null_without_training_labels(spark, tmp_path):
    reviews = [
        (1, "a", at(0).date(), None),
        (2, "a0", at(0).date(), "normal"),
        (3, "a0", at(0).date(), "stolen"),
    ]
    documents = [
        make_flat_document(1, "a", 5.0, 5.0),
        make_flat_document(2, "a0", 5.0, 5.0),
    ]
    result = flag_watched_days(
        spark, write_tables(tmp_path, watch_data=documents, day_reviews=reviews)
    )
    assert to_sorted_rows(result.drop("fix_date")) == [
        ("a", None, False, None, None),
        ("a0", "stolen", True, None, None),
    ]
