"""Reports on each vehicle's frequent locations and how they change over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    when,
)

from fleetgrid.functions.clock import is_weekend, utc_date, utc_hour
from fleetgrid.functions.geo import CELLS_PER_DEGREE, square
from fleetgrid.functions.positions import is_stationary
from fleetgrid.operators.density import dense_places
from fleetgrid.operators.fixes import map_points, track_points
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.skew import with_group_totals
from fleetgrid.sources.scratch import stage, stage_job
from fleetgrid.sources.tables import TableReader

LATER_PERIOD_START = datetime(2025, 3, 10, tzinfo=UTC)


def find_stationary_cells(track_points_df: DataFrame) -> DataFrame:
    """Find the cell where each device was stationary on the most days, per ``period`` ('night' or 'work')."""
    hour = utc_hour("gps_time")
    period = when(hour.between(0, 4), "night").when(
        hour.between(9, 16) & ~is_weekend("gps_time"), "work"
    )
    cells_df = (
        track_points_df.filter(is_stationary() & isnotnull(period))
        .withColumns({"period": period, **square(CELLS_PER_DEGREE)})
        .groupBy("device", "period", "x", "y")
        .agg(
            count_distinct(utc_date("gps_time")).alias("n_days"), count("*").alias("ct")
        )
    )
    return top_per_group(
        cells_df, ["device", "period"], [desc("n_days"), desc("ct"), "x", "y"], 1
    ).drop("place")


def compute_footprint_shift(track_points_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Count each device's cells before and from ``cutoff``, and measure the ``shift`` in its point distribution.

    The shift is the total variation distance, from 0 (identical) to 1 (disjoint); it is null unless the
    device has points in both periods.
    """
    is_later = col("gps_time") >= lit(cutoff)
    grouped_by_cell = track_points_df.withColumns(square(CELLS_PER_DEGREE)).groupBy(
        "device", "x", "y"
    )
    counts_df = stage(
        grouped_by_cell.agg(
            count_if(~is_later).alias("before"), count_if(is_later).alias("after")
        )
    ).frame
    return (
        with_group_totals(
            counts_df, ["device"], all_before=F.sum("before"), all_after=F.sum("after")
        )
        .groupBy("device")
        .agg(
            expr("count_if(before > 0) AS cells_before"),
            expr("count_if(after > 0) AS cells_after"),
            expr("count_if(before > 0 AND after > 0) AS cells_both"),
            expr(
                "sum(abs(try_divide(before, all_before) - try_divide(after, all_after))) / 2 AS shift"
            ),
        )
    )


def night_and_day_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each vehicle is usually parked at night and during working hours."""
    return find_stationary_cells(
        track_points(TableReader(spark, data_dir).flat_fixes())
    )


def footprint_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each device's footprint between two periods, to detect relocated or resold vehicles."""
    return compute_footprint_shift(
        track_points(TableReader(spark, data_dir).flat_fixes()), LATER_PERIOD_START
    )


def parking_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each vehicle's stationary fixes into its regular parking places, independent of any grid."""
    stationary_df = map_points(TableReader(spark, data_dir).flat_fixes()).filter(
        is_stationary()
    )
    return stage_job(dense_places, stationary_df, radius_m=50, min_neighbours=5).frame
