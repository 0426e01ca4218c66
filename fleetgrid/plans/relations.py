"""Reports on relationships between devices, their owners and their owners' friends."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, zeroifnull

from fleetgrid.functions.clock import period_index, period_start
from fleetgrid.functions.geo import CELLS_PER_DEGREE, SPOTS_PER_DEGREE, square
from fleetgrid.operators.fixes import map_points, track_points
from fleetgrid.operators.graphs import connected_components
from fleetgrid.operators.overlap import (
    find_colocated_pairs,
    count_shared_squares,
    find_similar_footprints,
    stage_pairs,
)
from fleetgrid.operators.ownership import (
    get_current_bindings,
    get_friendships,
    with_owner,
)
from fleetgrid.operators.skew import lookup_join, staged_join, with_group_totals
from fleetgrid.session import run_concurrently
from fleetgrid.sources.scratch import StagedTable, stage, stage_job
from fleetgrid.sources.tables import TableReader


def get_device_cells(usable: DataFrame) -> DataFrame:
    """Return the distinct map cells visited by each device."""
    return (
        usable.withColumns(square(CELLS_PER_DEGREE))
        .select("device", "x", "y")
        .distinct()
    )


def count_points_per_user(gps_points: DataFrame, owners: DataFrame) -> DataFrame:
    """Count points per user and cell, attributing each point to the device's owner as of its timestamp."""
    cell_points = gps_points.withColumns(square(CELLS_PER_DEGREE)).select(
        "doc_id", "device", "gps_time", "x", "y"
    )
    by_user_cell = with_owner(cell_points, owners).groupBy("user_id", "x", "y")
    return by_user_cell.agg(
        count("*").alias("ct"),
        count_distinct("device").alias("devices"),
        F.max("gps_time").alias("last_seen"),
    )


def find_similar_devices(
    usable: DataFrame, threshold: Fraction, min_cells: int
) -> DataFrame:
    """Find device pairs whose cell sets have a Jaccard similarity of at least ``threshold``.

    Devices with fewer than ``min_cells`` cells are excluded.
    """
    footprints = stage(get_device_cells(usable).withColumnRenamed("device", "holder"))
    return find_similar_footprints(footprints, threshold, min_cells).selectExpr(
        "least(a, b) AS device_a",
        "greatest(a, b) AS device_b",
        "shared",
        "combined",
        "shared / combined AS similarity",
    )


def find_colocated_devices(
    gps_points: DataFrame, slot_seconds: int, min_slots: int
) -> DataFrame:
    """Find device pairs that report from the same fine-grained grid square in at least ``min_slots`` time slots."""
    bucketed_points = gps_points.withColumns(
        {**square(SPOTS_PER_DEGREE), "slot": period_index("gps_time", slot_seconds)}
    )
    return find_colocated_pairs(
        bucketed_points.select("device", "slot", "x", "y"), min_slots
    ).select(
        col("a").alias("device_a"),
        col("b").alias("device_b"),
        "slots",
        *[
            period_start(col(col_name), slot_seconds).alias(col_name)
            for col_name in ("first_slot", "last_slot")
        ],
    )


def cells_of_friends(
    usable: DataFrame, owners: DataFrame, links: DataFrame
) -> DataFrame:
    """For each pair of friends, count the cells visited by each user's current devices and the cells in common."""
    footprints, footprint_index = _build_user_footprints(usable, owners)
    pairs = get_friendships(links).toDF("user_a", "user_b")
    for side in "ab":
        joined = lookup_join(
            pairs.withColumn("user_id", col(f"user_{side}")),
            footprint_index,
            ["user_id"],
        ).drop("user_id")
        pairs = joined.withColumnsRenamed(
            {"holder": side, "size": f"size_{side}", "cells": f"cells_{side}"}
        )
    overlaps = count_shared_squares(
        stage_pairs(pairs.select("a", "b", "size_a", "size_b")), footprints
    )
    return (
        lookup_join(
            pairs, stage(overlaps.select("a", "b", "shared")), ["a", "b"], "left"
        )
        .groupBy("user_a", "user_b", "cells_a", "cells_b")
        .agg(zeroifnull(F.sum("shared")).alias("shared"))
    )


def find_friend_circles(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Assign each user with a friend to a circle, i.e. a connected component of the friendship graph.

    Each row includes the circle's member count and its number of currently bound devices.
    """
    members = stage(
        connected_components(get_friendships(links)).withColumnRenamed(
            "node", "user_id"
        )
    )
    member_devices = lookup_join(get_current_bindings(owners), members, ["user_id"])
    device_counts = stage(
        member_devices.groupBy("component").agg(
            count_distinct("device").alias("devices")
        )
    )
    circle_members = with_group_totals(
        members.frame, ["component"], circle_id=F.min("user_id"), members=count("*")
    )
    return lookup_join(circle_members, device_counts, ["component"], "left").select(
        "user_id", "circle_id", "members", zeroifnull("devices").alias("devices")
    )


def user_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations per user, attributing each fix to the device's owner at the time of the fix."""
    tables = TableReader(spark, data_dir)
    return count_points_per_user(
        track_points(tables.flat_fixes()), tables.read("device_owners")
    )


def similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device pairs whose visited map cells have a Jaccard similarity of at least 0.6."""
    return find_similar_devices(
        map_points(TableReader(spark, data_dir).flat_fixes()),
        Fraction(3, 5),
        min_cells=5,
    )


def colocated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are repeatedly in the same place at the same time, such as two trackers in one vehicle."""
    return find_colocated_devices(
        track_points(TableReader(spark, data_dir).flat_fixes()),
        slot_seconds=600,
        min_slots=5,
    )


def friends_shared_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the map cells that each pair of friends has in common."""
    tables = TableReader(spark, data_dir)
    inputs = (
        map_points(tables.flat_fixes()),
        tables.read("device_owners"),
        tables.read("friend_links"),
    )
    return stage_job(cells_of_friends, *inputs).frame


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group app users into circles connected by friendship, with the device count of each circle."""
    tables = TableReader(spark, data_dir)
    return find_friend_circles(
        tables.read("friend_links"), tables.read("device_owners")
    )


def _build_user_footprints(
    usable: DataFrame, owners: DataFrame
) -> tuple[StagedTable, StagedTable]:
    """Split each user's cells into up to two disjoint footprints, returned with an index keyed by ``user_id``.

    The first is the footprint of the user's main (most widely shared) device, which is stored only once
    regardless of how many users share it. The second holds the cells visited only by the user's other devices.
    """

    def stage_bindings_with_main_device() -> StagedTable:
        bindings = with_group_totals(
            get_current_bindings(owners), ["device"], users=count("*")
        )
        return stage(
            with_group_totals(
                bindings,
                ["user_id"],
                main=expr("max_by(device, struct(users, device))"),
            )
        )

    device_cells, bindings = run_concurrently(
        usable.sparkSession,
        lambda: stage(get_device_cells(usable)),
        stage_bindings_with_main_device,
    )
    secondary_bindings = stage(bindings.frame.filter("device != main"))
    secondary_cells = staged_join(
        device_cells, secondary_bindings, ["device"]
    ).selectExpr("user_id", "main AS device", "x", "y")
    additional_cells = lookup_join(
        secondary_cells, device_cells, ["device", "x", "y"], "anti"
    )
    footprints = stage(
        device_cells.frame.selectExpr(
            "concat('device ', device) AS holder", "x", "y"
        ).unionByName(
            additional_cells.selectExpr(
                "concat('user ', user_id) AS holder", "x", "y"
            ).distinct()
        )
    )
    holder_expr = (
        "explode(array(concat('device ', main), concat('user ', user_id))) AS holder"
    )
    user_footprint_keys = bindings.frame.filter("device = main").selectExpr(
        "user_id", holder_expr
    )
    footprint_sizes = stage(
        footprints.frame.groupBy("holder").agg(count("*").alias("size"))
    )
    footprint_index = lookup_join(
        user_footprint_keys, footprint_sizes, ["holder"]
    ).withColumn("cells", F.sum("size").over(Window.partitionBy("user_id")))
    return footprints, stage(footprint_index)
