"""Predicts trip duration from the vehicle, departure time, origin and destination."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expm1,
    expr,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import is_weekend, seconds_between, utc_hour
from fleetgrid.functions.geo import great_circle_km
from fleetgrid.models.periods import TRAINING_END
from fleetgrid.operators.fixes import track_points
from fleetgrid.operators.skew import with_group_totals
from fleetgrid.operators.tracks import trips
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

_RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 8,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.7",
    "seed": 0,
}


def fit_predict_trip_durations(
    trips_df: DataFrame, training_end: datetime
) -> DataFrame:
    """Train on the trips that end before ``training_end`` and predict those that start at or after it.

    The random forest is fitted to the log duration, so that rare, very long trips do not skew the
    predictions for typical trips.
    """
    is_training = col("ended_at") < lit(training_end)
    duration = seconds_between("started_at", "ended_at")
    direct_km = great_circle_km("origin", "destination")
    labelled_df = trips_df.withColumns(
        {"actual_seconds": duration, "label": log1p(duration), "direct_km": direct_km}
    )
    all_trips = stage(
        labelled_df.drop("points", "km", "top_kmh"), training=count_if(is_training)
    )
    features_df = _with_features(all_trips.frame, is_training)
    test_df = features_df.filter(col("started_at") >= lit(training_end))
    if all_trips.measures["training"]:
        regressor = RandomForestRegressor(**_RANDOM_FOREST_PARAMS)
        test_df = regressor.fit(
            features_df.filter(is_training).select("features", "label")
        ).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))
    return test_df.select(
        "first_doc_id",
        "device",
        "actual_seconds",
        expm1("prediction").alias("predicted_seconds"),
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each trip after the training period."""
    return fit_predict_trip_durations(
        trips(track_points(TableReader(spark, data_dir).flat_fixes())), TRAINING_END
    )


def _with_features(trips_df: DataFrame, is_training: Column) -> DataFrame:
    """Add ``features`` built from values known at departure and leave-one-out stats of the device's training trips."""
    trip_stats = {
        "trips": when(is_training, 1.0),
        "log_seconds": when(is_training, col("label")),
        "log_km": when(is_training, log1p("direct_km")),
    }
    with_history_df = with_group_totals(
        trips_df,
        ["device"],
        **{name: F.sum(value) for name, value in trip_stats.items()}
    )
    leave_one_out = {
        name: col(name) - zeroifnull(value) for name, value in trip_stats.items()
    }
    features = [
        col("direct_km"),
        expr("abs(destination.lon - origin.lon) + abs(destination.lat - origin.lat)"),
        utc_hour("started_at"),
        is_weekend("started_at"),
        leave_one_out["trips"],
        try_divide(leave_one_out["log_seconds"], leave_one_out["trips"]),
        try_divide(
            leave_one_out["log_seconds"] - leave_one_out["log_km"],
            leave_one_out["trips"],
        )
        + log1p("direct_km"),
    ]
    vector = array_to_vector(
        array(*[zeroifnull(feature.cast("double")) for feature in features])
    )
    return with_history_df.withColumn("features", vector)
