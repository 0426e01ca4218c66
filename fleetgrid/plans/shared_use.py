"""Cross-vehicle reports: k-anonymous location counts, site occupancy, frequent routes and ride sharing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
    unix_micros,
    zeroifnull,
)

from fleetgrid.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_index,
    period_start,
)
from fleetgrid.functions.geo import (
    SPOTS_PER_DEGREE,
    great_circle_km,
    square,
    square_text,
)
from fleetgrid.operators.corridors import mine_closed_routes, build_trip_paths
from fleetgrid.operators.fixes import FIX_DEDUP_KEYS, map_points, track_points
from fleetgrid.operators.rectangles import RectangleIndex, build_site_index
from fleetgrid.operators.ride_matching import find_matching_trips
from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.operators.skew import lookup_join
from fleetgrid.operators.tracks import gap_seconds, with_previous_point, trips
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader


def write_k_anonymous_counts(
    valid_points: DataFrame,
    release_store: Store,
    audit_store: Store,
    min_devices: int = 5,
    zooms: int = 10,
) -> DataFrame:
    """Overwrite ``release_store`` with point counts per grid square, each covering at least ``min_devices`` devices.

    Fixes are deduplicated first. Squares below the threshold are rolled up into a parent square twice as wide, at
    most ``zooms`` times, and the number of points still ``withheld`` after that is written to ``audit_store``.
    Only squares with few devices are rolled up, so the collected arrays of device codes stay small.
    """
    deduplicated = (
        valid_points.select(*FIX_DEDUP_KEYS)
        .distinct()
        .withColumns(square(SPOTS_PER_DEGREE))
    )
    point_counts = stage(
        deduplicated.groupBy("x", "y", "device").agg(count("*").alias("ct"))
    )
    aggregates = [F.sum("ct").alias("ct"), count("*").alias("devices")]
    is_k_anonymous = col("devices") >= min_devices
    dense_squares = stage(
        point_counts.frame.groupBy("x", "y").agg(*aggregates).filter(is_k_anonymous)
    )
    sparse_counts = lookup_join(
        point_counts.frame, dense_squares, ["x", "y"], "anti", "devices"
    ).withColumn("zoom", lit(0))
    squares = sparse_counts.groupBy("zoom", "x", "y").agg(
        *aggregates, collect_list("device").alias("codes")
    )
    for _ in range(zooms):
        flagged = squares.withColumn("up", (~is_k_anonymous).cast("int"))
        grouped = flagged.groupBy(
            *map(
                expr,
                (
                    "zoom + up AS zoom",
                    "shiftright(x, up) AS x",
                    "shiftright(y, up) AS y",
                ),
            )
        )
        squares = grouped.agg(
            aggregates[0], array_distinct(flatten(collect_list("codes"))).alias("codes")
        )
        squares = squares.withColumn("devices", size("codes").cast("long"))
    rolled_up = stage(squares.drop("codes")).frame
    point_counts.discard()
    audit_store.replace(
        rolled_up.filter(~is_k_anonymous).select(
            zeroifnull(F.sum("ct")).alias("withheld")
        )
    )
    return release_store.replace(
        rolled_up.filter(is_k_anonymous).unionByName(
            dense_squares.frame.withColumn("zoom", lit(0))
        )
    )


def compute_occupancy(
    gps_points: DataFrame,
    sites: RectangleIndex,
    max_gap_seconds: int = 12 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute distinct ``devices``, total ``vehicle_seconds`` and ``peak`` occupancy per site and UTC date.

    A device is present from a point inside the site until its next point, unless the gap exceeds
    ``max_gap_seconds``. The peak is the maximum of a running total of arrivals and departures.
    """
    intervals = with_previous_point(gps_points, "gps_time", "lon", "lat").filter(
        (gap_seconds() > 0) & (gap_seconds() <= max_gap_seconds)
    )
    site_intervals = sites.containing(
        intervals.selectExpr("device", "before.*", "gps_time AS left_at")
    )
    day_range = sequence(
        period_index("gps_time", SECONDS_PER_DAY),
        period_index("left_at", SECONDS_PER_DAY),
    )
    daily_intervals = site_intervals.withColumn("day", explode(day_range))
    start_micros = unix_micros(
        greatest("gps_time", period_start(col("day"), SECONDS_PER_DAY))
    ).alias("since")
    end_micros = unix_micros(
        least("left_at", period_start(col("day") + 1, SECONDS_PER_DAY))
    ).alias("until")
    group_keys = ["zone_id", "day"]
    presence = stage(
        daily_intervals.select(*group_keys, "device", start_micros, end_micros).filter(
            "since < until"
        )
    ).frame

    vehicle_seconds = (expr("sum(until - since)") / MICROS_PER_SECOND).alias(
        "vehicle_seconds"
    )
    totals = presence.groupBy(*group_keys).agg(
        count_distinct("device").alias("devices"), vehicle_seconds
    )
    events = presence.selectExpr(
        *group_keys, "stack(2, since, 1, until, -1) AS (instant, change)"
    )
    deltas = events.groupBy(*group_keys, "instant").agg(F.sum("change").alias("change"))
    running_totals = (
        Sequences.of(deltas, group_keys, ["instant"])
        .annotate(present=preceding_sum(col("change")))
        .rows
    )
    peaks = running_totals.groupBy(*group_keys).agg(
        expr("max(struct(present + change AS level, -instant AS earliness)) AS top")
    )
    return totals.join(peaks, group_keys).selectExpr(
        "zone_id",
        "date_from_unix_date(int(day)) AS site_date",
        "devices",
        "vehicle_seconds",
        "top.level AS peak",
        "timestamp_micros(-top.earliness) AS peak_at",
    )


def find_ride_partners(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Count the distinct ``partners`` of each trip and select the match closest in time.

    Matches between devices that have ever had an owner in common are excluded.
    """
    matches = stage(matches).frame
    device_users = stage(
        owners.selectExpr("devicecode AS holder", "user_id").dropna().distinct()
    )
    device_pairs = matches.selectExpr(
        "device", "partner", "device AS holder"
    ).distinct()
    pairs_with_users = lookup_join(device_pairs, device_users, ["holder"]).withColumn(
        "holder", col("partner")
    )
    same_owner_pairs = (
        lookup_join(pairs_with_users, device_users, ["holder", "user_id"], "semi")
        .select("device", "partner")
        .distinct()
    )
    return (
        lookup_join(matches, stage(same_owner_pairs), ["device", "partner"], "anti")
        .groupBy("first_doc_id", "device")
        .agg(
            count_distinct("partner").alias("partners"),
            expr(
                "min(struct(micros_apart, partner_doc_id)).partner_doc_id AS best_doc_id"
            ),
        )
    )


def publish_anonymous_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish location counts for external use, generalized until each covers at least five vehicles."""
    valid_points = map_points(TableReader(spark, data_dir).all_fixes())
    return write_k_anonymous_counts(
        valid_points, Store.scratch(spark, "release"), Store.scratch(spark, "withheld")
    )


def site_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily dwell time and peak occupancy per site, for capacity planning of depots and car parks."""
    tables = TableReader(spark, data_dir)
    return compute_occupancy(
        track_points(tables.flat_fixes()), build_site_index(tables.read("map_zones"))
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three or more consecutive map cells that at least five vehicles traverse in the same order."""
    routes = mine_closed_routes(
        build_trip_paths(track_points(TableReader(spark, data_dir).flat_fixes())),
        min_devices=5,
        min_cells=3,
    )
    route_text = array_join(transform("route", square_text), ";")
    cell_count = size("route").cast("long")
    return routes.select(
        route_text.alias("route"), cell_count.alias("cells"), "devices", "trips"
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips of 2 km or more that match another owner's trip within 1 km at both ends and 30 minutes."""
    tables = TableReader(spark, data_dir)
    eligible_trips = trips(track_points(tables.flat_fixes())).filter(
        great_circle_km("origin", "destination") >= 2
    )
    return find_ride_partners(
        find_matching_trips(
            eligible_trips, reach_km=1, reach_seconds=SECONDS_PER_HOUR // 2
        ),
        tables.read("device_owners"),
    )
