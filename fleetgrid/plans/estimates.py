"""Approximate queries that use sketches and sampling where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgrid.functions.clock import utc_date
from fleetgrid.functions.geo import (
    CELLS_PER_DEGREE,
    SPOTS_PER_DEGREE,
    TILES_PER_DEGREE,
    square,
)
from fleetgrid.operators.fixes import map_points, points, track_points
from fleetgrid.operators.profiles import find_nearest_profiles
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader

# 2 ** 13 registers: at most 4 KiB per sketch and a standard error of about 1.2%.
_SKETCH_BITS = 13
_QUANTILE_ACCURACY = 1000
_BUCKETS_PER_HEAVY_SPOT = 32


def build_daily_tile_summaries(track_points_df: DataFrame) -> DataFrame:
    """Compute the point count and a HyperLogLog ``sketch`` of devices for each tile and date."""
    # Hash the device code because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device"), _SKETCH_BITS)
    grouped = track_points_df.withColumns(
        {**square(TILES_PER_DEGREE), "fix_date": utc_date("gps_time")}
    ).groupBy("x", "y", "fix_date")
    return grouped.agg(count("*").alias("ct"), sketch.alias("sketch"))


def estimate_trailing_week(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct devices per tile for each date and its trailing 7-day window, using only daily summaries."""
    is_same_day = col("days_later") == 0
    return (
        summaries_df.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("x", "y", date_add("fix_date", "days_later").alias("fix_date"))
        .agg(
            F.max(when(is_same_day, col("ct"))).alias("ct"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_week"),
        )
        .filter(isnotnull("ct"))
    )


def estimate_core_boxes(points_df: DataFrame, tail: float) -> DataFrame:
    """Estimate the median and the ``tail`` and ``1 - tail`` quantiles for each device and axis."""
    axes = ("lon", "lat")
    probabilities = {"lo": tail, "mid": 0.5, "hi": 1 - tail}
    quantiles = [
        percentile_approx(axis, list(probabilities.values()), _QUANTILE_ACCURACY).alias(
            axis
        )
        for axis in axes
    ]
    select_exprs = [
        f"{axis}[{i}] AS {name}_{axis}"
        for axis in axes
        for i, name in enumerate(probabilities)
    ]
    device_stats_df = points_df.groupBy("device").agg(
        count("*").alias("points"), *quantiles
    )
    return device_stats_df.selectExpr("device", "points", *select_exprs)


def find_heavy_hitters(points_df: DataFrame, one_in: int) -> DataFrame:
    """Return the spots that contain at least ``1 / one_in`` of all points.

    The first pass counts points in a fixed number of hash buckets. A heavy hitter's bucket must also reach
    the threshold, so the second pass computes exact counts only for spots in those buckets (at most ``one_in``).
    """
    bucket = pmod(xxhash64("x", "y"), lit(_BUCKETS_PER_HEAVY_SPOT * one_in))
    spots_df = points_df.withColumns(square(SPOTS_PER_DEGREE)).select(
        "x", "y", bucket.alias("bucket")
    )
    bucket_counts = stage(
        spots_df.groupBy("bucket").count(), total=zeroifnull(F.sum("count"))
    )
    total = lit(bucket_counts.measures["total"]).cast("long")
    is_heavy = col("count") * one_in >= total
    candidates_df = spots_df.join(
        broadcast(bucket_counts.frame.filter(is_heavy).select("bucket")),
        "bucket",
        "semi",
    )
    heavy_hitters_df = candidates_df.groupBy("x", "y").count().filter(is_heavy)
    return heavy_hitters_df.select(
        "x", "y", col("count").alias("ct_estimate"), total.alias("total_points")
    )


def sample_per_device(points_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` points per device, each with a ``weight``: the number of points it represents.

    The points with the smallest ``doc_id`` hashes are selected, so the sample does not depend on input
    partitioning or row order.
    """
    points_df = points_df.select("doc_id", "device", "lon", "lat")
    sample_df = top_per_group(
        points_df, ["device"], [xxhash64("doc_id", lit(seed)), "doc_id"], size
    )
    weights_df = points_df.groupBy("device").agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sample_df.join(weights_df, "device").select(*points_df.columns, "weight")


def approx_devices_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per map tile for each day and its trailing week, from stored daily sketches."""
    summaries_df = build_daily_tile_summaries(
        track_points(TableReader(spark, data_dir).flat_fixes())
    )
    return estimate_trailing_week(
        Store.scratch(spark, "tile-summaries").replace(summaries_df)
    )


def approx_core_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's median position and the box from the 5th to the 95th percentile on each axis."""
    return estimate_core_boxes(
        points(TableReader(spark, data_dir).all_positions()), tail=0.05
    )


def approx_heavy_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street-level spots with at least 1/2000 of all points, without counting every spot."""
    return find_heavy_hitters(
        map_points(TableReader(spark, data_dir).all_positions()), one_in=2000
    )


def approx_nearest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per device by counts per map cell, without comparing all pairs."""
    cell_points_df = map_points(TableReader(spark, data_dir).flat_fixes()).withColumns(
        square(CELLS_PER_DEGREE)
    )
    return find_nearest_profiles(
        cell_points_df.groupBy("device", "x", "y").count(), limit=3
    )


def sample_device_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 points per device, so that high-volume trackers cannot dominate map previews."""
    return sample_per_device(
        map_points(TableReader(spark, data_dir).flat_fixes()), size=50
    )
