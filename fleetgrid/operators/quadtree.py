"""Build a quadtree over each device's points without an iterative job per level.

Split positions depend only on the root block, so each point can independently compute its path down to
the maximum depth. Its leaf is then the first block on that path that is within capacity.
A path is encoded as an integer with two bits per level: upper longitude half, then upper latitude half.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from fleetgrid.functions.columns import evaluate_once
from fleetgrid.operators.boxes import CORNERS, compute_bounding_boxes
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import stage

MAX_DEPTH = 12

# Subtrees rooted at this depth are processed separately, so no task gets more than 4 ** 9 paths of one device.
_SUBTREE_DEPTH = 3


def build_quadtree_leaves(
    points: DataFrame, capacity: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the non-empty leaf blocks with their ``block_path``, corners and point count ``ct``.

    The root is the device's bounding box. A block splits into quadrants at its midpoint if it has more than
    ``capacity`` points and its depth is less than ``max_depth``; a value on the midpoint goes to the upper half.
    """
    if not _SUBTREE_DEPTH < max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth must be between {_SUBTREE_DEPTH + 1} and {MAX_DEPTH}, got {max_depth}"
        )
    root_boxes = stage(compute_bounding_boxes(points))
    points_with_bounds = lookup_join(
        points.select("device", "lon", "lat"), root_boxes, ["device"], key_size="points"
    )
    blocks = _count_deepest_blocks(points_with_bounds, max_depth)
    for depths in (range(_SUBTREE_DEPTH, max_depth), range(_SUBTREE_DEPTH)):
        blocks = _merge_within_capacity(blocks, depths, capacity)

    leaves = stage(
        blocks.selectExpr(
            "device", "lpad(conv(path, 10, 4), depth, '0') AS digits", "ct"
        )
    ).frame
    ranges = evaluate_once(
        lon=_leaf_range_sql("lon", upper_digits="23"),
        lat=_leaf_range_sql("lat", upper_digits="13"),
    )
    corners = [
        f"{axis}.{bound} AS {bound}_{axis}"
        for bound in ("lo", "hi")
        for axis in ("lon", "lat")
    ]
    leaves_with_bounds = lookup_join(
        leaves, root_boxes, ["device"], key_size="points"
    ).select("*", ranges)
    return leaves_with_bounds.selectExpr(
        "device", "concat('r', digits) AS block_path", *corners, "ct"
    )


def _leaf_range_sql(axis: str, upper_digits: str) -> str:
    """Build SQL for a leaf's ``lo``/``hi`` struct on one axis by bisecting the root range for each of ``digits``."""
    midpoint = "(span.lo + span.hi) * 0.5D"
    return f"""aggregate(
        array_remove(split(digits, ''), ''),
        struct(lo_{axis} AS lo, hi_{axis} AS hi),
        (span, digit) -> if(
            contains('{upper_digits}', digit),
            named_struct('lo', {midpoint}, 'hi', span.hi),
            named_struct('lo', span.lo, 'hi', {midpoint})
        )
    )"""


def _count_deepest_blocks(points: DataFrame, max_depth: int) -> DataFrame:
    """Return each device's non-empty blocks at ``max_depth``, with their ``path``, ``depth`` and point count ``ct``."""
    next_level_cols, path_bits = {}, []
    for axis, bit in (("lon", 2), ("lat", 1)):
        midpoint = f"(lo_{axis} + hi_{axis}) * 0.5D"
        next_level_cols[f"lo_{axis}"] = expr(
            f"if({axis} >= {midpoint}, {midpoint}, lo_{axis})"
        )
        next_level_cols[f"hi_{axis}"] = expr(
            f"if({axis} >= {midpoint}, hi_{axis}, {midpoint})"
        )
        path_bits.append(f"if({axis} >= {midpoint}, {bit}, 0)")
    next_level_cols["path"] = expr(" | ".join(["shiftleft(path, 2)", *path_bits]))
    # Non-nullable columns need no null checks, which keeps the generated code small enough for the JVM to compile.
    non_null_cols = [
        f"zeroifnull({name}) AS {name}" for name in ("lon", "lat", *CORNERS)
    ]
    points = points.selectExpr("device", "0 AS path", *non_null_cols)
    for _ in range(max_depth):
        points = points.withColumns(next_level_cols)
    return (
        points.groupBy("device", "path")
        .agg(count("*").alias("ct"))
        .withColumn("depth", lit(max_depth))
    )


def _merge_within_capacity(
    blocks: DataFrame, depths: range, capacity: int
) -> DataFrame:
    """Merge blocks into their shallowest ancestor at one of ``depths`` that is within capacity, if any."""
    ancestors = [f"ancestor{depth}" for depth in depths]
    blocks = blocks.selectExpr(
        "*", *[f"shiftright(path, 2 * (depth - {d})) AS ancestor{d}" for d in depths]
    )
    candidate_depths = []
    for prefix_len, depth in enumerate(depths, start=1):
        # Ordering by the remaining ancestors lets all these windows share a single sort.
        window = Window.partitionBy("device", *ancestors[:prefix_len]).orderBy(
            *ancestors[prefix_len:], "path"
        )
        total = F.sum("ct").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        candidate_depths.append(when(total <= capacity, depth))
    return (
        blocks.withColumn("leaf_depth", coalesce(*candidate_depths, "depth"))
        .withColumns(
            {
                "path": expr("shiftright(path, 2 * (depth - leaf_depth))"),
                "depth": col("leaf_depth"),
            }
        )
        .groupBy("device", ancestors[0], "depth", "path")
        .agg(F.sum("ct").alias("ct"))
        .drop(ancestors[0])
    )
