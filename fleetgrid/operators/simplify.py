"""Track simplification with the Douglas-Peucker algorithm."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    expr,
    greatest,
    hypot,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.operators.skew import lookup_join, with_group_totals
from fleetgrid.operators.tracks import TRACK_ORDER
from fleetgrid.sources.scratch import stage

# On a spiral, each pass splits off only one point. Forcing a midpoint split this often keeps the pass count logarithmic.
_PASSES_PER_HALVING = 16

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def downsample_tracks(
    points: DataFrame,
    track_keys: Sequence[str],
    tolerance: float,
    piece_points: int = 20_000,
) -> DataFrame:
    """Return, per track, its number of ``points`` and the ordered ``kept_doc_ids`` of the retained points.

    Each dropped point is within ``tolerance`` degrees of the segment between its retained neighbours. A
    track with more than ``piece_points`` points is first split by distributed aggregation, at the same farthest
    points a single task would choose, until each piece fits in one task.
    """

    @arrow_udf("array<bigint>")
    def simplify_paths(paths: pa.Array) -> pa.Array:
        vertices = paths.flatten()
        offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
        keep_mask = _douglas_peucker(
            vertices.field("lon").to_numpy() + 1j * vertices.field("lat").to_numpy(),
            offsets,
            tolerance,
        )
        kept_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
        return pa.ListArray.from_arrays(
            kept_offsets.astype(np.int32), vertices.field("doc_id").filter(keep_mask)
        )

    track_points = points.select(
        *track_keys, *TRACK_ORDER, struct(*TRACK_ORDER, "lon", "lat").alias("point")
    )
    long_tracks = stage(
        track_points.groupBy(*track_keys).count().filter(col("count") > piece_points)
    )
    short_track_points = (
        lookup_join(track_points, long_tracks, track_keys, "anti", "count")
        if long_tracks.rows
        else track_points
    )
    single_piece_aggs = (
        expr("0L AS piece"),
        expr("count(*) AS points"),
        expr("sort_array(collect_list(point)) AS path"),
    )
    pieces = [short_track_points.groupBy(*track_keys).agg(*single_piece_aggs)]
    if long_tracks.rows:
        pieces += _pieces(
            lookup_join(track_points, long_tracks, track_keys, "semi", "count"),
            track_keys,
            tolerance,
            piece_points,
        )
    return (
        reduce(DataFrame.unionByName, pieces)
        .select(*track_keys, "piece", "points", simplify_paths("path").alias("kept"))
        .groupBy(*track_keys)
        .agg(
            F.sum("points").alias("points"),
            expr(
                "array_distinct(flatten(sort_array(collect_list(struct(piece, kept))).kept)) AS kept_doc_ids"
            ),
        )
    )


def _pieces(
    points: DataFrame, track_keys: Sequence[str], tolerance: float, piece_points: int
) -> Iterator[DataFrame]:
    """Split long tracks iteratively, yielding on each pass the pieces that are short enough or within the tolerance.

    Each row carries its piece's endpoints as ``head`` and ``tail``. A split point belongs to the piece it starts.
    """
    indexed = (
        Sequences.of(points, track_keys, TRACK_ORDER)
        .annotate(serial=preceding_sum(lit(1)))
        .rows
    )
    indexed = stage(
        indexed.select(*track_keys, struct("serial", "point").alias("own"))
    ).frame
    pending = with_group_totals(
        indexed, track_keys, head=F.min("own"), tail=F.max("own")
    )
    piece_keys = [*track_keys, "piece"]
    for pass_number in count(1):
        pending = pending.withColumn("piece", col("head.serial"))
        centrality = expr("-abs(2 * own.serial - head.serial - tail.serial)")
        split_priority = (
            struct(_chord_distance(), centrality)
            if pass_number % _PASSES_PER_HALVING
            else centrality
        )
        split_points = pending.groupBy(*piece_keys).agg(
            when(
                F.max(_chord_distance()) > tolerance,
                F.max(struct(split_priority, "own"))["own"],
            ).alias("split"),
            F.count("*").alias("size"),
        )
        subdivided = lookup_join(
            pending, stage(split_points), piece_keys, key_size="size"
        ).selectExpr(
            *track_keys,
            "own",
            "if(own.serial >= split.serial, split, head) AS head",
            "if(own.serial < split.serial, split, tail) AS tail",
            "split IS NULL AS is_straight",
        )
        needs_split = expr(
            f"NOT is_straight AND tail.serial - head.serial > {piece_points}"
        )
        subdivided = stage(subdivided, open=count_if(needs_split))
        vertices_sql = "collect_list(own.point) FILTER (WHERE NOT is_straight OR own.serial = head.serial)"
        yield subdivided.frame.filter(~needs_split).groupBy(
            *track_keys, col("head.serial").alias("piece")
        ).agg(
            expr("count(*) AS points"),
            expr(
                f"array_append(sort_array({vertices_sql}), any_value(tail.point)) AS path"
            ),
        )
        if not subdivided.measures["open"]:
            return
        pending = subdivided.frame.filter(needs_split)


def _chord_distance() -> Column:
    """Return the distance from the row's point to the segment between the endpoints of its piece."""
    (x, y), (u, v) = (
        [expr(f"{target}.point.{axis} - head.point.{axis}") for axis in ("lon", "lat")]
        for target in ("own", "tail")
    )
    projection = least(
        greatest(try_divide(x * u + y * v, u * u + v * v), lit(0.0)), lit(1.0)
    )
    return hypot(x - projection * u, y - projection * v)


def _douglas_peucker(
    positions: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in a batch of paths given as complex numbers, vectorised over segments."""
    keep_mask = np.zeros(len(positions), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    first, last = offsets[:-1], offsets[1:] - 1
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior_counts = last - first - 1
        segment_starts = np.cumsum(interior_counts) - interior_counts
        segment_idx = np.repeat(np.arange(len(interior_counts)), interior_counts)
        interior_idx = (
            np.arange(interior_counts.sum()) + (first + 1 - segment_starts)[segment_idx]
        )

        chord = (positions[last] - positions[first])[segment_idx]
        displacement = positions[interior_idx] - positions[first][segment_idx]
        projection = np.divide(
            displacement, chord, out=np.zeros_like(displacement), where=chord != 0
        ).real
        distance = np.abs(displacement - np.clip(projection, 0, 1) * chord)

        max_distance = np.maximum.reduceat(distance, segment_starts)
        farthest_idx = np.minimum.reduceat(
            np.where(
                distance == max_distance[segment_idx], interior_idx, len(positions)
            ),
            segment_starts,
        )
        needs_split = max_distance > tolerance
        split_idx = farthest_idx[needs_split]
        keep_mask[split_idx] = True
        first = np.concatenate([first[needs_split], split_idx])
        last = np.concatenate([split_idx, last[needs_split]])
    return keep_mask
