"""Reports on grids and block counts: point assignment, block lookups, summaries and grid size planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    every,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    try_multiply,
    try_sum,
    when,
    zeroifnull,
)

from fleetgrid.functions.grid import Steps, edge_count, is_valid_step
from fleetgrid.functions.positions import all_finite
from fleetgrid.operators.blocks import Grids, grid_size, count_points_per_block
from fleetgrid.operators.boxes import CORNERS, compute_bounding_boxes
from fleetgrid.operators.fixes import points
from fleetgrid.operators.quadtree import build_quadtree_leaves
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.rectangles import (
    count_box_overlaps,
    count_in_device_rectangles,
)
from fleetgrid.operators.skew import lookup_join
from fleetgrid.plans.block_counts import TOWN_STEPS
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

CANDIDATE_STEPS = (
    (1, 1),
    (0.5, 0.25),
    (0.02, 0.01),
    (0.0002, 0.0001),
    (0, 0.01),
    (0.02, -1),
)

_SATURATED_COUNT = 2**63 - 1


def match_points_to_blocks(points_df: DataFrame, steps: Steps) -> DataFrame:
    """Return one row per point and containing block. Unmatched points get one row with indexes -1 and the reason."""
    located_df = Grids.around(points_df, steps).locate(
        points_df.select("doc_id", "device", "lon", "lat")
    )
    outcome = (
        when(isnotnull("i"), "counted")
        .when(grid_size() == 0, "no_grid")
        .otherwise("missed")
    )
    return located_df.select(
        "doc_id", "device", "i", "j", outcome.alias("outcome")
    ).fillna(-1, ["i", "j"])


def count_points_per_request(requests_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return ``is_valid`` for each request and, if valid, ``ct``: the device's point count in the requested block."""
    is_valid = (
        all_finite("b_lon", "b_lat", "lon_step", "lat_step")
        & (col("lon_step") > 0)
        & (col("lat_step") > 0)
    )
    request_boxes_df = requests_df.select(
        "request_id",
        is_valid.alias("is_valid"),
        col("devicecode").alias("device"),
        col("b_lon").alias("lo_lon"),
        col("b_lat").alias("lo_lat"),
        (col("b_lon") + col("lon_step")).alias("hi_lon"),
        (col("b_lat") + col("lat_step")).alias("hi_lat"),
    )
    counts = stage(
        count_in_device_rectangles(
            points_df, request_boxes_df.filter("is_valid"), closed=False
        )
    )
    joined_df = lookup_join(request_boxes_df, counts, ["device", *CORNERS], "left")
    return joined_df.select(
        "request_id", "is_valid", when(col("is_valid"), zeroifnull("ct")).alias("ct")
    )


def plan_grid_sizes(
    points_df: DataFrame, candidate_steps: Sequence[tuple[float, float]]
) -> DataFrame:
    """Compute the total and maximum grid size and the number of empty grids for each candidate step pair.

    Metrics are null if the pair is invalid or the value overflows 64 bits.
    """
    plans = array(
        *[
            struct(
                lit(plan_no).alias("plan_no"),
                lit(lon_step).cast("double").alias("lon_step"),
                lit(lat_step).cast("double").alias("lat_step"),
                lit(is_valid_step(lon_step) and is_valid_step(lat_step)).alias(
                    "is_valid"
                ),
            )
            for plan_no, (lon_step, lat_step) in enumerate(candidate_steps, start=1)
        ]
    )
    edge_counts = [edge_count(axis, f"{axis}_step") for axis in ("lon", "lat")]
    size = when(least(*edge_counts) == 0, 0).when(
        greatest(*edge_counts) < _SATURATED_COUNT, try_multiply(*edge_counts)
    )
    sizes_df = (
        compute_bounding_boxes(points_df)
        .select("*", inline(plans))
        .filter("is_valid")
        .withColumn("size", size)
    )
    # A placeholder row with size 0 and a null device keeps each plan in the result even if there are no points.
    placeholders_df = points_df.sparkSession.range(1, numPartitions=1).select(
        inline(plans), lit(0).alias("size")
    )

    def null_if_invalid_or_overflow(metric: Column) -> Column:
        return when(col("is_valid") & every(isnotnull("size")), metric)

    return (
        sizes_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("plan_no", "lon_step", "lat_step", "is_valid")
        .agg(
            null_if_invalid_or_overflow(try_sum("size")).alias("total_blocks"),
            null_if_invalid_or_overflow(F.max("size")).alias("max_blocks"),
            when(col("is_valid"), count(when(col("size") == 0, col("device")))).alias(
                "empty_grids"
            ),
        )
    )


def get_top_blocks(points_df: DataFrame, steps: Steps, limit: int) -> DataFrame:
    """Return each device's top ``limit`` blocks by point count, with their ``share`` of its total count."""
    blocks_df = stage(count_points_per_block(points_df, steps)).frame
    totals_df = blocks_df.groupBy("device").agg(F.sum("ct").alias("counted"))
    top_blocks_df = top_per_group(
        blocks_df, ["device"], [desc("ct"), "i", "j"], limit
    ).join(totals_df, "device")
    return top_blocks_df.selectExpr(
        "device", "place", "i", "j", "b_lon", "b_lat", "ct", "ct / counted AS share"
    )


def compute_block_profiles(points_df: DataFrame, steps: Steps) -> DataFrame:
    """Compute each device's grid size, occupancy and concentration (top block share and entropy)."""
    grids = Grids.around(points_df, steps)
    ct, total_ct = col("ct"), F.sum("ct")
    entropy = when(count("*") == 1, 0.0).otherwise(
        log2(total_ct) - F.sum(ct * log2(ct)) / total_ct
    )
    occupancy_df = (
        grids.occupied(points_df)
        .groupBy("device")
        .agg(
            count("*").alias("occupied"),
            total_ct.alias("counted"),
            (F.max(ct) / total_ct).alias("top_share"),
            entropy.alias("entropy_bits"),
        )
    )
    sizes_df = grids.shapes.frame.select(
        "device", "points", grid_size().alias("n_blocks")
    )
    return sizes_df.join(occupancy_df, "device", "left").fillna(
        0, ["occupied", "counted"]
    )


def upload_device_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's point count and the bounding box that the main job uses for its grid."""
    return compute_bounding_boxes(
        points(TableReader(spark, data_dir).nested_positions())
    )


def device_grid_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower corner of every block in each device's grid, without counts, for drawing grids on a map."""
    grids = Grids.around(points(TableReader(spark, data_dir).flat_fixes()), TOWN_STEPS)
    return grids.all_blocks().select("device", "i", "j", "b_lon", "b_lat")


def assign_points_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point in the flat collection to its block, and flag points that match no block."""
    return match_points_to_blocks(
        points(TableReader(spark, data_dir).flat_fixes()), TOWN_STEPS
    )


def count_requested_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points for each device and block listed in ``block_requests``."""
    reader = TableReader(spark, data_dir)
    return count_points_per_request(
        reader.read("block_requests"), points(reader.flat_fixes())
    )


def grid_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many blocks each candidate step pair would produce, before running the job."""
    return plan_grid_sizes(
        points(TableReader(spark, data_dir).nested_positions()), CANDIDATE_STEPS
    )


def top_blocks_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's three most visited blocks."""
    return get_top_blocks(
        points(TableReader(spark, data_dir).nested_positions()), TOWN_STEPS, limit=3
    )


def device_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's grid occupancy and how concentrated its visits are."""
    return compute_block_profiles(
        points(TableReader(spark, data_dir).flat_fixes()), TOWN_STEPS
    )


def overlapping_device_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each device, count the other devices that operate in the same area, based on bounding box overlap."""
    return count_box_overlaps(
        stage(
            compute_bounding_boxes(points(TableReader(spark, data_dir).flat_fixes()))
        ).frame
    )


def adaptive_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree per device that splits blocks with more than 50 points, so no step sizes are needed."""
    return build_quadtree_leaves(
        points(TableReader(spark, data_dir).flat_fixes()), capacity=50, max_depth=12
    )
