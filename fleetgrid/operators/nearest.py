"""K-nearest-neighbour search from places to device positions by great-circle distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from fleetgrid.functions.geo import EARTH_RADIUS_KM, POSITION_SQL, great_circle_km
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.rectangles import RectangleIndex
from fleetgrid.sources.scratch import stage

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_KM * 1000)
_SQUARE_WIDTHS = [4.0**-level for level in range(1, 6)]


def latest_positions(points: DataFrame) -> DataFrame:
    """Return each device's latest timed point by ``gps_time``, breaking ties by the greatest ``doc_id``."""
    latest = points.groupBy("device").agg(
        F.max(struct("gps_time", "doc_id", "lon", "lat")).alias("latest")
    )
    return latest.select(
        "device", "latest.doc_id", "latest.gps_time", "latest.lon", "latest.lat"
    )


def find_nearest_positions(
    places: DataFrame, positions: DataFrame, key: str, limit: int, max_metres: int
) -> DataFrame:
    """Return the ``limit`` nearest devices within ``max_metres`` of each place, ranked by rounded ``metres``, then code.

    ``places`` must have the ``key`` column and a ``centre``. The search radius is bounded by the smallest map
    square that contains the centre and at least ``limit`` positions, which keeps it small in dense areas.
    """
    # Among devices at identical coordinates, only the first `limit` can appear in the result.
    candidates = top_per_group(positions, ["lon", "lat"], ["device"], limit)
    positions = stage(candidates.select("device", "lon", "lat")).frame
    dense_squares = (
        _assign_to_squares(positions, POSITION_SQL)
        .groupBy("width", "x", "y")
        .count()
        .filter(col("count") >= limit)
    )
    diagonal = when(
        isnotnull("count"), col("width") * (math.sqrt(2) * _METRES_PER_DEGREE)
    )
    # Pad the radius by one metre to include every position that rounds to the same distance.
    search_circles = (
        _assign_to_squares(places, "centre")
        .join(dense_squares, ["width", "x", "y"], "left")
        .groupBy(key, "centre")
        .agg(
            ((least(F.min(diagonal), lit(max_metres)) + 1) / _METRES_PER_DEGREE).alias(
                "radius"
            )
        )
    )
    metres = floor(great_circle_km("centre") * 1000 + 0.5)
    distances = (
        RectangleIndex.of(_build_search_boxes(search_circles))
        .containing(positions)
        .select(key, "device", metres.alias("metres"))
    )
    nearest = top_per_group(
        distances.filter(col("metres") <= max_metres),
        [key],
        ["metres", "device"],
        limit,
    )
    return nearest.select(key, "place", "device", "metres")


def _assign_to_squares(df: DataFrame, position_expr: str) -> DataFrame:
    square_exprs = (
        f"floor({position_expr}.lon / width) AS x",
        f"floor({position_expr}.lat / width) AS y",
    )
    return df.withColumn("width", explode(lit(_SQUARE_WIDTHS))).selectExpr(
        "*", *square_exprs
    )


def _build_search_boxes(search_circles: DataFrame) -> DataFrame:
    """Return each circle's bounding boxes: two if it crosses the antimeridian, a full band if it covers a pole."""
    covers_pole = "abs(centre.lat) + radius >= 90"
    centre_lons = f"if({covers_pole}, array(0D), array(centre.lon - 360, centre.lon, centre.lon + 360))"
    half_width = f"if({covers_pole}, 181, degrees(asin(sin(radians(radius)) / cos(radians(centre.lat)))))"
    boxes = search_circles.selectExpr(
        "*", f"explode({centre_lons}) AS middle", f"{half_width} AS half_width"
    ).selectExpr(
        *search_circles.columns,
        "middle - half_width AS lo_lon",
        "centre.lat - radius AS lo_lat",
        "middle + half_width AS hi_lon",
        "centre.lat + radius AS hi_lat",
    )
    return boxes.filter("lo_lon <= 180 AND hi_lon >= -180")
