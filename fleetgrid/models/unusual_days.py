"""Flags days on which a vehicle deviates from its usual behaviour, a possible sign of theft or misuse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from fleetgrid.functions.clock import utc_date, utc_hour
from fleetgrid.functions.geo import encode_square_id
from fleetgrid.functions.grid import Steps
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.fixes import track_points
from fleetgrid.operators.skew import with_group_totals
from fleetgrid.plans.block_counts import TOWN_STEPS
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

# Pseudo-count of zero-surprisal points added to each day, so that one outlier fix on a low-activity day is not flagged.
_MIN_BASELINE_POINTS = 3
# Lower bound on the standard deviation, in bits, even for a perfectly regular vehicle.
_MIN_SPREAD = 0.5


def detect_anomalous_days(
    points_df: DataFrame, steps: Steps, threshold: float = 3.0, min_other_days: int = 5
) -> DataFrame:
    """Return one row per device and date, scored against all other days of the same device.

    A point has high surprisal if the device was in its block, or drove in its hour, on few other days.
    Blocks come from a fixed map grid, so that an anomalous trip cannot shift their boundaries.

    * ``new_block_share``, ``new_hour_share``: the fraction of points in blocks or hours seen on no other day.
    * ``surprise_bits``: the mean surprisal of the day's points.
    * ``score``: the z-score of ``surprise_bits`` against the other days, so a taxi that goes somewhere
      new every day is not flagged. Null if there are fewer than ``min_other_days`` other days.
    * ``is_unusual``: whether the score is at least ``threshold``.
    """
    block = encode_square_id(
        floor(col("lon") / steps.lon), floor(col("lat") / steps.lat)
    )
    features = create_map(
        lit("block"), block, lit("hour"), when(is_moving(), utc_hour("gps_time"))
    )
    features_df = points_df.select(
        "device",
        utc_date("gps_time").alias("fix_date"),
        explode(features).alias("trait", "value"),
    )
    counts_df = stage(
        features_df.dropna().groupBy("device", "fix_date", "trait", "value").count()
    ).frame

    # The partitions of both windows below have at most one row per calendar day.
    other_matching_days = (
        count("*").over(Window.partitionBy("device", "trait", "value")) - 1
    )
    point_count = F.sum(when(col("trait") == "block", col("count")))
    surprisal = expr("sum(count * log2((other_days + 0.5D) / (alike + 0.5D)))")
    daily_df = (
        with_group_totals(
            counts_df, ["device"], other_days=count_distinct("fix_date") - 1
        )
        .withColumn("alike", other_matching_days)
        .groupBy("device", "fix_date", "other_days")
        .agg(
            point_count.alias("points"),
            *[
                (
                    expr(f"sum(if(trait = '{feature}' AND alike = 0, count, 0))")
                    / point_count
                ).alias(f"new_{feature}_share")
                for feature in ("block", "hour")
            ],
            (surprisal / (point_count + _MIN_BASELINE_POINTS)).alias("surprise_bits"),
        )
    )

    bits = col("surprise_bits")
    device_window = Window.partitionBy("device")
    mean, mean_square = (
        try_divide(F.sum(term).over(device_window) - term, "other_days")
        for term in (bits, bits * bits)
    )
    z_score = (bits - mean) / sqrt(mean_square - mean * mean + _MIN_SPREAD**2)
    scored_df = daily_df.withColumn(
        "score", when(col("other_days") >= min_other_days, z_score)
    ).drop("other_days")
    return scored_df.withColumn(
        "is_unusual", coalesce(col("score") >= threshold, lit(False))
    )


def unusual_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle's days against its usual blocks and hours, and flag the anomalies."""
    return detect_anomalous_days(
        track_points(TableReader(spark, data_dir).flat_fixes()), TOWN_STEPS
    )
