"""Time-ordered device tracks and the segments, trips, stays and visits derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from fleetgrid.functions.clock import seconds_between
from fleetgrid.functions.geo import POSITION_SQL, cell_id, great_circle_km, in_rectangle
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.rectangles import RectangleIndex
from fleetgrid.operators.sequences import Sequences, at_end, at_start

TRACK_ORDER = ("gps_time", "doc_id")
TRIP_GAP_SECONDS = 600

_ENTERS_CELL = "NOT cell <=> before.cell"


def build_tracks(
    points_df: DataFrame, order_by: Sequence[str] = TRACK_ORDER
) -> Sequences:
    """Order each device's points, by default by GPS time with ties broken by arrival order."""
    return Sequences.of(points_df, ["device"], order_by)


def with_previous_point(points_df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``before`` struct with ``columns`` from the device's previous point, or null if there is none."""
    return build_tracks(points_df).with_previous(*columns).rows


def gap_seconds() -> Column:
    """Return the seconds elapsed since the previous point, ``before``."""
    return seconds_between("before.gps_time", "gps_time")


def trips(points_df: DataFrame, max_gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Sessionize moving points into trips of at least two points with no gap over ``max_gap_seconds``.

    Stationary points and points without a plausible speed are filtered out and do not end a trip. Each trip
    has ``first_doc_id``, start and end times, ``points``, ``km``, ``top_kmh``, ``origin`` and ``destination``.
    """
    moving_tracks = build_tracks(points_df.filter(is_moving())).with_previous(
        "gps_time", "lon", "lat"
    )
    is_trip_start = isnull("before") | (gap_seconds() > max_gap_seconds)
    trips_df = moving_tracks.runs(
        is_trip_start,
        keep=col("points") >= 2,
        first_doc_id=(at_start, "doc_id"),
        started_at=(F.min, "gps_time"),
        ended_at=(F.max, "gps_time"),
        points=(F.sum, lit(1)),
        km=(F.sum, when(~is_trip_start, great_circle_km("before"))),
        top_kmh=(F.max, "speed_kmh"),
        from_lon=(at_start, "lon"),
        from_lat=(at_start, "lat"),
        to_lon=(at_end, "lon"),
        to_lat=(at_end, "lat"),
    )
    return trips_df.selectExpr(
        *[
            "first_doc_id",
            "device",
            "started_at",
            "ended_at",
            "points",
            "km",
            "top_kmh",
        ],
        "struct(from_lon AS lon, from_lat AS lat) AS origin",
        "struct(to_lon AS lon, to_lat AS lat) AS destination",
    )


def find_cell_entries(points_df: DataFrame) -> DataFrame:
    """Return the points where a device enters a ``cell`` from ``before.cell``, which is null for its first point."""
    return with_previous_point(points_df.withColumn("cell", cell_id()), "cell").filter(
        _ENTERS_CELL
    )


def visits(points_df: DataFrame, *columns: str) -> DataFrame:
    """Return the first point of each run of points in one ``cell``, with the previous visit in ``before``.

    Each visit has that point's device, time, ``doc_id`` and extra ``columns``, plus ``previous_cell``.
    """
    tracks = build_tracks(points_df.withColumn("cell", cell_id())).with_previous("cell")
    return tracks.staged_subsequences(
        expr(_ENTERS_CELL), *columns, "cell", "before.cell AS previous_cell"
    )


def find_cell_runs(
    points_df: DataFrame,
    order_by: Sequence[str],
    min_seconds: int,
    max_gap_seconds: int,
) -> DataFrame:
    """Return runs of points in one ``cell`` lasting at least ``min_seconds`` with no gap over ``max_gap_seconds``."""
    tracks = build_tracks(
        points_df.withColumn("cell", cell_id()), order_by
    ).with_previous("gps_time", "cell")
    return tracks.runs(
        starts=expr(_ENTERS_CELL) | (gap_seconds() > max_gap_seconds),
        keep=seconds_between("started_at", "ended_at") >= min_seconds,
        cell=(F.max, "cell"),
        started_at=(F.min, "gps_time"),
        ended_at=(F.max, "gps_time"),
        points=(F.sum, lit(1)),
    )


def crossings(points_df: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Return one row per point and zone that it enters or leaves. Devices start outside all zones.

    A point enters the zones that contain it but not the previous point, and leaves those that contain
    the previous point but not it, so a single lookup handles both cases by swapping the two positions.
    """
    probes_df = (
        with_previous_point(points_df, "lon", "lat")
        .filter(f"NOT {POSITION_SQL} <=> before")
        .selectExpr(
            "*",
            f"stack(2, 'enter', {POSITION_SQL}, before, 'leave', before, {POSITION_SQL}) AS (crossing, inside, outside)",
        )
        .withColumns({"lon": col("inside.lon"), "lat": col("inside.lat")})
    )
    crossings_df = zones.containing(probes_df).filter(
        isnull("outside") | ~in_rectangle("outside")
    )
    current_position = expr("if(crossing = 'enter', inside, outside)")
    return crossings_df.withColumns(
        {"lon": current_position["lon"], "lat": current_position["lat"]}
    ).drop("before", "inside", "outside")
