"""Exact density-based clustering of each device's points, avoiding all-pairs comparisons in dense areas.

Positions are converted to Earth-centred vectors in metres, which need no special handling at the
poles or the antimeridian. A typical device has few enough distinct positions, or *spots*, to be
clustered in a single task. For hot devices, space is partitioned into cubes small enough that all points
in a cube are neighbours. Points in a dense cube are therefore core without any comparison, and clusters
are the connected components of the cube graph (following Gan and Tao, "DBSCAN revisited").
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    explode,
    expr,
    floor,
    least,
    radians,
    sequence,
    shiftright,
    sin,
    struct,
)

from fleetgrid.functions.geo import EARTH_RADIUS_KM
from fleetgrid.operators.graphs import connected_components, find_local_components
from fleetgrid.operators.skew import find_hot_devices, lookup_join
from fleetgrid.session import run_concurrently
from fleetgrid.sources.scratch import stage

_EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
_AXES = "xyz"
_NEIGHBOUR_CUBE_RADIUS = 2
_BUCKET_BITS = 3
_MAX_LOCAL_SPOTS = 32
_SUBDIVISIONS_PER_SIDE = 4


def dense_places(
    points: DataFrame, radius_m: float, min_neighbours: int, task_spots: int = 1024
) -> DataFrame:
    """Return one row per cluster of core points, with ``first_doc_id``, ``device``, ``points`` and the centroid.

    A core point has at least ``min_neighbours`` points of its device, itself included, within ``radius_m``.
    Core points within that radius of each other share a cluster; non-core points are excluded.
    A device with more than ``task_spots`` distinct positions is distributed across multiple tasks.
    """
    chord_radius = 2 * _EARTH_RADIUS_M * math.sin(radius_m / (2 * _EARTH_RADIUS_M))
    lon, lat = radians("lon"), radians("lat")
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    spots = stage(
        points.groupBy("device", "lon", "lat")
        .agg(F.count("*").alias("weight"), F.min("doc_id").alias("doc_id"))
        .withColumn(
            "at",
            struct(
                *[
                    (value * _EARTH_RADIUS_M).alias(axis)
                    for axis, value in unit_vector.items()
                ]
            ),
        )
    ).frame

    hot_devices = find_hot_devices(spots, task_spots)
    members = _cluster_locally(
        lookup_join(spots, hot_devices, ["device"], "anti"),
        chord_radius,
        min_neighbours,
    )
    if hot_devices.rows:
        hot_device_spots = lookup_join(spots, hot_devices, ["device"], "semi")
        members = members.unionByName(
            _cluster_by_cubes(hot_device_spots, chord_radius, min_neighbours)
        )
    total_weight = F.sum("weight")
    return (
        members.groupBy("device", "place")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            total_weight.alias("points"),
            *[
                (F.sum(col(axis) * col("weight")) / total_weight).alias(axis)
                for axis in ("lon", "lat")
            ],
        )
        .select("first_doc_id", "device", "points", "lon", "lat")
    )


def _cluster_locally(spots: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Return the core spots with their cluster ID ``place``, clustering in memory. For devices with few spots."""

    def cluster_device(device_spots: pa.Table) -> pa.Table:
        axes = [axis.to_numpy() for axis in device_spots["at"].flatten()]
        is_neighbour = sum((axis[:, None] - axis) ** 2 for axis in axes) <= radius**2
        is_core = is_neighbour @ device_spots["weight"].to_numpy() >= min_neighbours
        edges = np.array(np.triu(is_neighbour[is_core][:, is_core]).nonzero())
        return device_spots.filter(is_core).append_column(
            "place", [find_local_components(is_core.sum(), edges)]
        )

    return spots.groupBy("device").applyInArrow(
        cluster_device, spots.selectExpr("*", "bigint(NULL) AS place").schema
    )


def _cluster_by_cubes(
    spots: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return the core spots with their cluster ID ``place``, using the cube graph. Scales to any number of spots."""
    cube_size = radius / math.sqrt(3) * 0.999
    indexed_spots = spots.withColumn("cube", _cube_index(cube_size))
    cubes = stage(
        indexed_spots.groupBy("device", "cube").agg(
            F.sum("weight").alias("fill"), F.min("doc_id").alias("node")
        )
    )
    cube_spots, adjacent_cubes = run_concurrently(
        spots.sparkSession,
        lambda: stage(
            lookup_join(indexed_spots, cubes, ["device", "cube"], key_size="fill").drop(
                "cube"
            )
        ).frame,
        lambda: stage(_find_adjacent_cubes(cubes.frame)).frame,
    )
    core_spots = stage(
        _find_core_spots(cube_spots, adjacent_cubes, radius, min_neighbours)
    ).frame
    clusters = stage(
        connected_components(
            _find_connected_cubes(core_spots, adjacent_cubes, radius, cube_size)
        )
    )
    labelled = lookup_join(core_spots, clusters, ["node"], "left")
    return labelled.selectExpr(*spots.columns, "coalesce(component, node) AS place")


def _cube_index(cube_size: float) -> Column:
    return struct(*[floor(col(f"at.{axis}") / cube_size).alias(axis) for axis in _AXES])


def _is_within_radius(radius: float, delta_template: str) -> Column:
    """Check that a vector's length is at most ``radius``. ``delta_template`` is SQL for its component on axis ``{0}``."""
    return (
        expr(" + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _AXES))
        <= radius**2
    )


def _find_adjacent_cubes(cubes: DataFrame) -> DataFrame:
    """Return the pairs ``a``, ``b`` of a device's cubes that may contain neighbours, by joining on spatial buckets."""
    bucket_keys = [f"bucket_{axis}" for axis in _AXES]
    bucket_exprs = [
        f"shiftright(cube.{axis}, {_BUCKET_BITS}) AS bucket_{axis}" for axis in _AXES
    ]
    targets = cubes.selectExpr("device", "node AS b", "cube AS other", *bucket_exprs)
    probes = cubes.selectExpr("device", "node AS a", "cube")
    for axis, bucket_key in zip(_AXES, bucket_keys):
        bounds = [
            shiftright(
                col(f"cube.{axis}") + sign * _NEIGHBOUR_CUBE_RADIUS, _BUCKET_BITS
            )
            for sign in (-1, 1)
        ]
        probes = probes.withColumn(bucket_key, explode(sequence(*bounds)))
    is_adjacent = " AND ".join(
        f"abs(cube.{axis} - other.{axis}) <= {_NEIGHBOUR_CUBE_RADIUS}" for axis in _AXES
    )
    return (
        probes.join(targets, ["device", *bucket_keys])
        .filter(is_adjacent)
        .select("a", "b")
    )


def _find_core_spots(
    spots: DataFrame, adjacent_cubes: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return all spots in dense cubes, plus the spots in sparse cubes that have enough neighbours."""
    is_dense = col("fill") >= min_neighbours
    candidates = spots.filter(~is_dense).selectExpr("node AS a", "struct(*) AS spot")
    probes = stage(candidates.join(adjacent_cubes, "a").selectExpr("b AS node", "spot"))
    confirmed = (
        lookup_join(spots, probes, ["node"])
        .filter(_is_within_radius(radius, "at.{0} - spot.at.{0}"))
        .groupBy("spot")
        .agg(F.sum("weight").alias("neighbours"))
        .filter(col("neighbours") >= min_neighbours)
    )
    return spots.filter(is_dense).unionByName(confirmed.select("spot.*"))


def _find_connected_cubes(
    core_spots: DataFrame, adjacent_cubes: DataFrame, radius: float, cube_size: float
) -> DataFrame:
    """Return the pairs of adjacent cubes connected by two core spots within ``radius`` of each other.

    Bounding boxes and one sample spot per side resolve most pairs. If one side has few spots, they are compared
    directly with the other side. If both sides have many, they are subdivided and the checks are repeated.
    """
    edges_by_depth = []
    candidate_pairs = adjacent_cubes.filter("a < b")
    for depth in count():
        subcube_spots = core_spots.withColumn(
            "part", _cube_index(cube_size / _SUBDIVISIONS_PER_SIDE**depth)
        )
        parent_cols = (
            [
                _cube_index(cube_size / _SUBDIVISIONS_PER_SIDE ** (depth - 1)).alias(
                    "parent"
                )
            ]
            if depth
            else []
        )
        subcubes = subcube_spots.groupBy("node", *parent_cols, "part").agg(
            F.count("*").alias("spots"),
            F.min("at").alias("sample"),
            expr("struct(min(at.x) AS x, min(at.y) AS y, min(at.z) AS z) AS min"),
            expr("struct(max(at.x) AS x, max(at.y) AS y, max(at.z) AS z) AS max"),
        )
        for side in "ab":
            key_mapping = {"node": side} | (
                {"parent": f"parent_{side}"} if depth else {}
            )
            side_stats = subcubes.select(
                *key_mapping, struct("*").alias(f"side_{side}")
            ).withColumnsRenamed(key_mapping)
            candidate_pairs = candidate_pairs.join(
                side_stats, list(key_mapping.values())
            )

        is_linked = _is_within_radius(radius, "side_a.sample.{0} - side_b.sample.{0}")
        needs_split = ~is_linked & (
            least("side_a.spots", "side_b.spots") > _MAX_LOCAL_SPOTS
        )
        boxes_in_range = _is_within_radius(
            radius,
            "greatest(side_a.min.{0} - side_b.max.{0}, side_b.min.{0} - side_a.max.{0}, 0)",
        )
        nearby_pairs = stage(
            candidate_pairs.filter(boxes_in_range), crowded=count_if(needs_split)
        )
        spot_edges = _link_by_spot_distance(
            nearby_pairs.frame.filter(~is_linked & ~needs_split), subcube_spots, radius
        )
        edges_by_depth.append(
            nearby_pairs.frame.filter(is_linked)
            .select("a", "b")
            .unionByName(spot_edges)
        )
        if not nearby_pairs.measures["crowded"]:
            return reduce(DataFrame.unionByName, edges_by_depth)
        unresolved = nearby_pairs.frame.filter(needs_split).join(
            edges_by_depth[-1].distinct(), ["a", "b"], "anti"
        )
        candidate_pairs = unresolved.selectExpr(
            "a", "b", "side_a.part AS parent_a", "side_b.part AS parent_b"
        )


def _link_by_spot_distance(
    pairs: DataFrame, subcube_spots: DataFrame, radius: float
) -> DataFrame:
    """Return the pairs where a spot on the smaller side is within ``radius`` of a spot on the larger side."""
    oriented = pairs.selectExpr(
        "a",
        "b",
        "if(side_a.spots <= side_b.spots, side_a, side_b) AS few",
        "if(side_a.spots <= side_b.spots, side_b, side_a) AS many",
    )
    small_side_spots = oriented.select("a", "b", "many", "few.node", "few.part").join(
        subcube_spots, ["node", "part"]
    )
    probes = stage(
        small_side_spots.selectExpr("a", "b", "many.node", "many.part", "at AS asker")
    )
    return (
        lookup_join(subcube_spots, probes, ["node", "part"])
        .filter(_is_within_radius(radius, "at.{0} - asker.{0}"))
        .select("a", "b")
    )
