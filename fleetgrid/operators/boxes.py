"""Bounding boxes: the minimum and maximum longitude and latitude, computed independently per axis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least, when

from fleetgrid.operators.ranking import compute_order_statistics
from fleetgrid.operators.sequences import Sequences, greatest_before, least_before
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import StagedTable, stage

CORNERS = ("lo_lon", "lo_lat", "hi_lon", "hi_lat")
BOX_SCHEMA = "device string, lo_lon double, lo_lat double, hi_lon double, hi_lat double"


def bounding_box_aggregates(where: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's positions, optionally filtered by ``where``."""
    aggregates = []
    for corner in CORNERS:
        bound, axis = corner.split("_")
        # Adding zero normalizes -0.0 to 0.0, so that the result does not depend on row order.
        value = expr(f"{axis} + 0D")
        agg_func = F.min if bound == "lo" else F.max
        aggregates.append(
            agg_func(value if where is None else when(where, value)).alias(corner)
        )
    return aggregates


def compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Return one row per device with its bounding box corners and its number of ``points``."""
    return points.groupBy("device").agg(
        *bounding_box_aggregates(), count("*").alias("points")
    )


def compute_trimmed_boxes(points: DataFrame, trim_divisor: int) -> DataFrame:
    """Return one bounding box per device, trimming ``1 / trim_divisor`` of its points from each tail of each axis.

    A histogram of at most 36,001 bins per axis identifies the bins that contain the two cutoffs. Only the
    values in or beyond those bins, a small fraction of the total, are then sorted.
    """
    keys = ["device", "is_lon"]
    values = points.selectExpr(
        "device", "stack(2, true, lon, false, lat) AS (is_lon, value)"
    )
    values = values.selectExpr(
        "*", "floor(least(greatest(value, -180), 180) * 100) AS band"
    )
    axis_window = Window.partitionBy(*keys)
    cutoff_bins = (
        values.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(axis_window),
                "so_far": F.sum("count").over(axis_window.orderBy("band")),
            }
        )
        .selectExpr("*", f"total DIV {trim_divisor} AS trimmed")
        .groupBy(*keys, "total", "trimmed")
        .agg(
            expr("min(band) FILTER (WHERE so_far > trimmed) AS lo_band"),
            expr("min(band) FILTER (WHERE so_far >= total - trimmed) AS hi_band"),
        )
    )
    tail_values = lookup_join(
        values, stage(cutoff_bins), keys, key_size="total"
    ).filter("band <= lo_band OR band >= hi_band")
    bounds = compute_order_statistics(
        tail_values, [*keys, "trimmed"], "value", lo="trimmed + 1", hi="size - trimmed"
    )
    return bounds.groupBy("device").agg(
        expr("max(lo) FILTER (WHERE is_lon) AS lo_lon"),
        expr("max(lo) FILTER (WHERE NOT is_lon) AS lo_lat"),
        expr("max(hi) FILTER (WHERE is_lon) AS hi_lon"),
        expr("max(hi) FILTER (WHERE NOT is_lon) AS hi_lat"),
    )


def box_growth(points: DataFrame, known_boxes: StagedTable) -> DataFrame:
    """Return the points that expand their device's running bounding box, each with the expanded box.

    The running box starts from ``known_boxes`` and grows in ``doc_id`` order. Points inside the known box,
    eventually nearly all of them, are filtered out before sorting.
    """
    is_outside = expr(
        "lo_lon IS NULL OR NOT (lon BETWEEN lo_lon AND hi_lon AND lat BETWEEN lo_lat AND hi_lat)"
    )
    expanded_corners = {
        corner: (least if corner.startswith("lo") else greatest)(corner, corner[-3:])
        for corner in CORNERS
    }
    previous_corners = {
        f"earlier_{corner}": (
            least_before if corner.startswith("lo") else greatest_before
        )(value)
        for corner, value in expanded_corners.items()
    }
    outliers = lookup_join(points, known_boxes, ["device"], "left").filter(is_outside)
    return (
        Sequences.of(outliers, ["device"], ["doc_id"])
        .annotate(**previous_corners)
        .rows.withColumns(
            {corner: coalesce(f"earlier_{corner}", corner) for corner in CORNERS}
        )
        .filter(is_outside)
        .withColumns(expanded_corners)
        .select("doc_id", "device", *CORNERS)
    )
