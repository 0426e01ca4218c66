"""Spatial joins and counts between positions and rectangles (``lo_lon``, ``lo_lat``, ``hi_lon``, ``hi_lat``)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    lit,
    sequence,
    when,
)

from fleetgrid.functions.geo import in_rectangle
from fleetgrid.functions.positions import all_finite
from fleetgrid.operators.boxes import CORNERS
from fleetgrid.operators.dominance import count_dominated_points
from fleetgrid.operators.skew import find_hot_devices, lookup_join
from fleetgrid.sources.scratch import StagedTable, stage

# Up to this many rectangles per device, it is cheapest to join them directly to the device's points.
MAX_DIRECT_JOIN_RECTANGLES = 128

# Grid square width in degrees at each index level, and the maximum extent of a rectangle in squares.
_SQUARE_WIDTHS = tuple(8.0**level / 128 for level in range(6))
_SQUARES_ACROSS = 8
_MAP_LIMITS = {"lon": 180, "lat": 90}


@dataclass(frozen=True)
class RectangleIndex:
    """A multi-level grid index of rectangles of any size, keyed by the squares they intersect.

    Each rectangle is indexed at the level that matches its size, which bounds its number of entries
    however large it is. Looking up a position takes one equi-join probe per level in use.
    """

    entries: StagedTable

    @classmethod
    def of(cls, rectangles: DataFrame) -> "RectangleIndex":
        """Index the rectangles with a positive area, skipping any with a null or NaN bound."""
        bounds = {
            axis: (_clamp_to_map("lo", axis), _clamp_to_map("hi", axis))
            for axis in _MAP_LIMITS
        }
        extent = greatest(*[hi - lo for lo, hi in bounds.values()])
        width = coalesce(
            *[
                when(extent <= _SQUARES_ACROSS * width, width)
                for width in _SQUARE_WIDTHS
            ]
        )
        entries = rectangles.withColumn("_width", width)
        for axis, (lo, hi) in bounds.items():
            square_indices = sequence(
                floor(lo / col("_width")), floor(hi / col("_width"))
            )
            has_extent = (col(f"lo_{axis}") < col(f"hi_{axis}")) & ~isnan(f"hi_{axis}")
            entries = entries.filter(has_extent).withColumn(
                f"_{axis}_square", explode(square_indices)
            )
        return cls(stage(entries, widths=collect_set("_width")))

    def containing(self, positions: DataFrame) -> DataFrame:
        """Join each position to every rectangle that contains it; upper bounds are exclusive."""
        widths = lit(sorted(self.entries.measures["widths"])).cast("array<double>")
        square_cols = {
            f"_{axis}_square": floor(col(axis) / col("_width")) for axis in _MAP_LIMITS
        }
        probes = positions.withColumn("_width", explode(widths)).withColumns(
            square_cols
        )
        join_keys = ["_width", *square_cols]
        return (
            lookup_join(probes, self.entries, join_keys)
            .filter(in_rectangle())
            .drop(*join_keys)
        )


def build_site_index(zones: DataFrame) -> RectangleIndex:
    """Build an index of the site zones that have four finite bounds."""
    sites = zones.filter((col("zone_kind") == "site") & all_finite(*CORNERS))
    return RectangleIndex.of(sites.select("zone_id", *CORNERS))


def count_in_device_rectangles(
    points: DataFrame, rectangles: DataFrame, closed: bool
) -> DataFrame:
    """Count the device's points as ``ct`` per distinct ``device`` and rectangle; empty rectangles may be omitted.

    Upper bounds are inclusive only if ``closed``. Devices with few rectangles use a range join;
    devices with many use dominance counting, which avoids generating point-rectangle pairs.
    """
    has_valid_bounds = (col("lo_lon") <= col("hi_lon")) & (
        col("lo_lat") <= col("hi_lat")
    )
    rectangles = (
        rectangles.filter(has_valid_bounds & isnotnull("device"))
        .select("device", *CORNERS)
        .distinct()
    )
    points = points.select("device", "lon", "lat")
    hot_devices = find_hot_devices(rectangles, MAX_DIRECT_JOIN_RECTANGLES)
    if not hot_devices.rows:
        return _count_by_range_join(points, rectangles, closed)
    direct_counts = _count_by_range_join(
        points, lookup_join(rectangles, hot_devices, ["device"], "anti"), closed
    )
    hot_inputs = [
        lookup_join(df, hot_devices, ["device"], "semi") for df in (points, rectangles)
    ]
    return direct_counts.unionByName(_count_by_dominance(*hot_inputs, closed))


def count_box_overlaps(boxes: DataFrame) -> DataFrame:
    """Count, per device, the other closed boxes ``overlapping`` its box and those ``contained`` in it.

    Each relation is four inequalities between corners, so both reduce to dominance counts and
    overlapping pairs never have to be enumerated.
    """
    dimensions = dict.fromkeys(["d0", "d1", "d2", "d3"], lit(True))

    def stack_relations(overlapping_coords: str, contained_coords: str) -> DataFrame:
        stack_sql = f"stack(2, 'overlapping', {overlapping_coords}, 'contained', {contained_coords})"
        return boxes.select("device", expr(stack_sql).alias("relation", *dimensions))

    outer_coords = "hi_lon, hi_lat, -lo_lon, -lo_lat"
    candidates = stack_relations(
        "lo_lon, lo_lat, -hi_lon, -hi_lat", outer_coords
    ).withColumn("weight", lit(1).cast("long"))
    counts = count_dominated_points(
        candidates,
        stack_relations(outer_coords, outer_coords),
        ["relation"],
        dimensions,
    )
    count_excluding_self = col("below") - 1
    return counts.groupBy("device").agg(
        *[
            F.max(when(col("relation") == name, count_excluding_self)).alias(name)
            for name in ("overlapping", "contained")
        ]
    )


def _clamp_to_map(bound: str, axis: str) -> Column:
    return expr(
        f"least(greatest({bound}_{axis}, -{_MAP_LIMITS[axis]}), {_MAP_LIMITS[axis]})"
    )


def _count_by_range_join(
    points: DataFrame, rectangles: DataFrame, closed: bool
) -> DataFrame:
    in_closed_rectangle = expr(
        "lon BETWEEN lo_lon AND hi_lon AND lat BETWEEN lo_lat AND hi_lat"
    )
    pairs = lookup_join(points, stage(rectangles), ["device"]).filter(
        in_closed_rectangle if closed else in_rectangle()
    )
    return pairs.groupBy("device", *CORNERS).agg(count("*").alias("ct"))


def _count_by_dominance(
    points: DataFrame, rectangles: DataFrame, closed: bool
) -> DataFrame:
    """Count the points in each rectangle by inclusion-exclusion over the dominance counts of its four corners."""
    positions = points.groupBy("device", "lon", "lat").agg(count("*").alias("weight"))
    probes = rectangles
    for axis in ("lon", "lat"):
        probes = probes.selectExpr(
            "*",
            f"stack(2, lo_{axis}, false, hi_{axis}, true) AS ({axis}, upper_{axis})",
        )
    inclusive_by_axis = {
        axis: col(f"upper_{axis}") & lit(closed) for axis in ("lon", "lat")
    }
    signed_count = when(col("upper_lon") == col("upper_lat"), col("below")).otherwise(
        -col("below")
    )
    corner_counts = count_dominated_points(
        positions, probes, ["device"], inclusive_by_axis
    )
    return corner_counts.groupBy("device", *CORNERS).agg(
        F.sum(signed_count).alias("ct")
    )
