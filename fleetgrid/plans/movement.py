"""Per-vehicle trajectory reports: dwell times, stays, trips, mileage and track repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from fleetgrid.functions.geo import (
    CELLS_PER_DEGREE,
    cell_id,
    great_circle_km,
    square,
    decode_square_id,
)
from fleetgrid.functions.positions import is_valid_map_point, is_valid_device_code
from fleetgrid.operators.fixes import deduplicate_points, track_points
from fleetgrid.operators.sequences import last_non_null, next_non_null
from fleetgrid.operators.simplify import downsample_tracks
from fleetgrid.operators.tracks import (
    TRACK_ORDER,
    find_cell_runs,
    gap_seconds,
    with_previous_point,
    build_tracks,
    trips,
)
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

# A tracker is considered offline after this long without a fix.
OFFLINE_AFTER_SECONDS = 12 * SECONDS_PER_HOUR


def compute_dwell_times(
    track_points_df: DataFrame, offline_after_seconds: int = OFFLINE_AFTER_SECONDS
) -> DataFrame:
    """Compute the point count, visit count and dwell time (total time to each next point) per device and cell."""
    # Attribute each leg's point and any new visit to its end cell, and its duration to its start cell.
    attributed_df = (
        with_previous_point(
            track_points_df.withColumn("cell", cell_id()), "gps_time", "cell"
        )
        .withColumn("gap", micros_between("before.gps_time", "gps_time"))
        .selectExpr(
            "*",
            f"if(gap <= {offline_after_seconds * MICROS_PER_SECOND}, gap, 0) AS dwell",
        )
        .selectExpr(
            "device",
            "stack(2, cell, 1, 0L, NOT cell <=> before.cell, before.cell, 0, dwell, false)",
        )
        .toDF("device", "cell", "points", "dwell", "is_visit")
    )
    cell_totals_df = (
        attributed_df.filter("cell IS NOT NULL")
        .groupBy("device", "cell")
        .agg(
            F.sum("points").alias("ct"),
            (F.sum("dwell") / MICROS_PER_SECOND).alias("dwell_seconds"),
            count_if("is_visit").alias("visits"),
        )
    )
    return cell_totals_df.select(
        "device", *decode_square_id("cell"), "ct", "dwell_seconds", "visits"
    )


def detect_stays(
    track_points_df: DataFrame,
    min_seconds: int,
    offline_after_seconds: int = OFFLINE_AFTER_SECONDS,
) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a device reported continuously from one cell."""
    runs_df = find_cell_runs(
        track_points_df, [*TRACK_ORDER, "pos"], min_seconds, offline_after_seconds
    )
    return runs_df.select(
        "device", "started_at", "ended_at", *decode_square_id("cell"), "points"
    )


def aggregate_flows(trips_df: DataFrame) -> DataFrame:
    """Compute the trip count, distinct devices and mean duration per origin-destination cell pair."""
    endpoint_columns = [
        cell_index.alias(f"{prefix}_{axis}")
        for prefix, position in (("from", "origin"), ("to", "destination"))
        for axis, cell_index in square(CELLS_PER_DEGREE, position).items()
    ]
    return trips_df.groupBy(*endpoint_columns).agg(
        count("*").alias("trips"),
        count_distinct("device").alias("devices"),
        avg(seconds_between("started_at", "ended_at")).alias("mean_seconds"),
    )


def compute_daily_distance(
    track_points_df: DataFrame, max_speed_kmh: float = 250, tolerance_km: float = 1
) -> DataFrame:
    """Sum leg distances per device and end date; implausibly fast legs are excluded and counted as ``jumps``."""
    is_jump = col("leg_km") > tolerance_km + max_speed_kmh * (
        gap_seconds() / SECONDS_PER_HOUR
    )
    return (
        with_previous_point(track_points_df, "gps_time", "lon", "lat")
        .withColumn("leg_km", great_circle_km("before"))
        .groupBy("device", utc_date("gps_time").alias("fix_date"))
        .agg(
            count("*").alias("points"),
            count_if(is_jump).alias("jumps"),
            F.sum(when(~is_jump, col("leg_km")).otherwise(0.0)).alias("km"),
        )
    )


def detect_spikes(
    track_points_df: DataFrame,
    min_spike_km: float = 10,
    max_neighbour_gap_km: float = 5,
) -> DataFrame:
    """Find points over ``min_spike_km`` from both neighbours, where those are under ``max_neighbour_gap_km`` apart.

    Points are deduplicated first, since a resent duplicate would be a zero-distance neighbour and mask the spike.
    """
    deduplicated_df = stage(deduplicate_points(track_points_df)).frame
    legs_df = with_previous_point(deduplicated_df, "doc_id", "lon", "lat").withColumn(
        "km", great_circle_km("before")
    )
    endpoints_expr = (
        "stack(2, doc_id, true, before.lon, before.lat, before.doc_id, false, lon, lat)"
    )
    # Long legs are rare, so filter to them first. A spike is the end of one long leg and the start of the next.
    return (
        legs_df.filter(col("km") > min_spike_km)
        .selectExpr("device", "km", f"{endpoints_expr} AS (doc_id, arrives, lon, lat)")
        .groupBy("doc_id", "device")
        .agg(
            expr("max(struct(km, lon, lat)) FILTER (WHERE arrives) AS before"),
            expr("max(struct(km, lon, lat)) FILTER (WHERE NOT arrives) AS after"),
        )
        .filter(great_circle_km("before", "after") < max_neighbour_gap_km)
        .selectExpr(
            "doc_id", "device", "before.km AS km_before", "after.km AS km_after"
        )
    )


def find_reporting_gaps(
    track_points_df: DataFrame, min_seconds: int = OFFLINE_AFTER_SECONDS
) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between a device's consecutive points, with the distance moved."""
    long_gaps_df = with_previous_point(
        track_points_df, "gps_time", "lon", "lat"
    ).filter(gap_seconds() > min_seconds)
    return long_gaps_df.select(
        "device",
        col("before.gps_time").alias("silent_from"),
        col("gps_time").alias("silent_until"),
        great_circle_km("before").alias("km"),
    )


def interpolate_missing_positions(
    fixes_df: DataFrame, max_span_seconds: int
) -> DataFrame:
    """Return timestamped fixes lacking a valid position, interpolated if their valid neighbours are close in time."""
    timestamped_df = fixes_df.filter(is_valid_device_code() & isnotnull("gps_time"))
    marked_df = timestamped_df.withColumn(
        "good", when(is_valid_map_point(), struct("gps_time", "lon", "lat"))
    )
    annotated_tracks = build_tracks(marked_df).annotate(
        before=last_non_null(col("good")), after=next_non_null(col("good"))
    )
    span_micros = micros_between("before.gps_time", "after.gps_time")
    can_interpolate = coalesce(
        span_micros <= max_span_seconds * MICROS_PER_SECOND, lit(False)
    )
    fraction = zeroifnull(
        try_divide(micros_between("before.gps_time", "gps_time"), span_micros)
    )
    interpolated_columns = [
        when(
            can_interpolate,
            col("before")[axis] + (col("after")[axis] - col("before")[axis]) * fraction,
        ).alias(axis)
        for axis in ("lon", "lat")
    ]
    return annotated_tracks.rows.filter(isnull("good")).select(
        "doc_id", "device", can_interpolate.alias("repaired"), *interpolated_columns
    )


def cell_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's dwell time per cell, which unlike a point count does not depend on the reporting rate."""
    return compute_dwell_times(track_points(TableReader(spark, data_dir).flat_fixes()))


def cell_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a vehicle stayed in one cell for at least 30 minutes, across upload boundaries."""
    return detect_stays(
        track_points(TableReader(spark, data_dir).nested_fixes()), min_seconds=1800
    )


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's trips with their start and end times, distance and top speed."""
    return trips(track_points(TableReader(spark, data_dir).flat_fixes())).drop(
        "origin", "destination"
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's trips by origin and destination map cell."""
    return aggregate_flows(
        trips(track_points(TableReader(spark, data_dir).flat_fixes()))
    )


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's daily mileage, excluding physically impossible jumps."""
    return compute_daily_distance(
        track_points(TableReader(spark, data_dir).flat_fixes())
    )


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single outlier fixes far from the previous and next fix, which inflate bounding boxes."""
    return detect_spikes(track_points(TableReader(spark, data_dir).flat_fixes()))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tracker's reporting gaps of over twelve hours, and how far its vehicle moved during each."""
    return find_reporting_gaps(track_points(TableReader(spark, data_dir).flat_fixes()))


def repair_lost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate positions for fixes with zero or missing coordinates instead of dropping them."""
    return interpolate_missing_positions(
        TableReader(spark, data_dir).flat_fixes(), max_span_seconds=1800
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vehicle's daily track for storage and display, with a tolerance of 0.0005 degrees."""
    track_points_df = track_points(TableReader(spark, data_dir).flat_fixes())
    return downsample_tracks(
        track_points_df.withColumn("fix_date", utc_date("gps_time")),
        ["device", "fix_date"],
        tolerance=0.0005,
    )
