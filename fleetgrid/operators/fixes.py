"""Normalize source documents into GPS fixes, and split the fixes into valid points and rejected records.

A *fix* is one reported position, valid or not. Both collections are normalized to the same schema:
``source``, ``doc_id``, ``pos``, ``device``, ``has_data``, ``coordinates``, ``lon``, ``lat``,
``gps_time``, ``speed_kmh`` and ``received_at``. A *point* is a fix that passed validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from fleetgrid.functions.columns import evaluate_once
from fleetgrid.functions.positions import ZeroRule, is_valid_map_point, is_point

# Points that match on these columns are duplicates of the same fix.
FIX_DEDUP_KEYS = ("device", "gps_time", "lon", "lat")


def flat_fixes(documents: DataFrame) -> DataFrame:
    """Return one fix per flat document."""
    return _normalize_fixes(
        documents, "flat", "0", "gps.coordinates", "gps_time", "speed_kmh"
    )


def nested_fixes(documents: DataFrame) -> DataFrame:
    """Explode ``data`` into one fix per entry; a document without entries yields one row with ``has_data`` false."""
    exploded = documents.selectExpr("*", "posexplode_outer(data) AS (pos, entry)")
    return _normalize_fixes(
        exploded,
        "nested",
        "pos",
        "entry.gps.coordinates",
        "entry.gps_time",
        "entry.speed_kmh",
    )


def nested_positions(documents: DataFrame) -> DataFrame:
    """Like :func:`nested_fixes`, but omit time and speed, which Spark would read from the source even if unused."""
    exploded = documents.selectExpr(
        "*", "posexplode_outer(data.gps.coordinates) AS (pos, coordinates)"
    )
    return _normalize_fixes(exploded, "nested", "pos", "coordinates")


def points(fixes: DataFrame, rule: ZeroRule = ZeroRule.AXIS) -> DataFrame:
    """Return the fixes with a device and a finite position that passes the zero rule. Duplicates are kept."""
    return fixes.filter(is_point(rule))


def timed_points(fixes: DataFrame) -> DataFrame:
    """Return the points with a non-null ``gps_time``."""
    return points(fixes).filter(isnotnull("gps_time"))


def map_points(fixes: DataFrame) -> DataFrame:
    """Return the points that are valid for the shared map."""
    return fixes.filter(is_valid_map_point())


def track_points(fixes: DataFrame) -> DataFrame:
    """Return the map points with a non-null ``gps_time``, which can be ordered into a device's track."""
    return map_points(fixes).filter(isnotnull("gps_time"))


def select_rejected_fixes(fixes: DataFrame, reason: Column) -> DataFrame:
    """Return the fixes with a non-null rejection ``reason``, with their source identifiers and raw coordinates."""
    with_reason = fixes.select(
        "source", "doc_id", "pos", "device", "coordinates", reason.alias("reason")
    )
    return with_reason.filter(isnotnull("reason"))


def deduplicate_points(df: DataFrame) -> DataFrame:
    """Deduplicate points by device, time and position, keeping the smallest ``doc_id``."""
    return df.groupBy(*FIX_DEDUP_KEYS).agg(F.min("doc_id").alias("doc_id"))


def _normalize_fixes(
    df: DataFrame, source: str, pos_expr: str, *fields: str
) -> DataFrame:
    fixes = df.selectExpr(
        f"'{source}' AS source",
        "doc_id",
        f"coalesce({pos_expr}, 0) AS pos",
        "devicecode AS device",
        f"{pos_expr} IS NOT NULL AS has_data",
        *fields,
        "received_at",
    )
    return fixes.select(
        "*", evaluate_once(lon="get(coordinates, 0)", lat="get(coordinates, 1)")
    )
