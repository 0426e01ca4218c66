"""Mine frequent routes: sequences of map cells, of any length, that many devices drive in the same order.

Each path position emits one truncated suffix. Suffixes are partitioned by their leading cells, so one task counts all
routes with that prefix (Berberich and Bedathur, "Computing n-gram statistics in MapReduce"). Every subroute of a
frequent route is frequent, so only positions whose entire suffix was frequent enter the next pass, which quadruples
the suffix length. The number of passes is thus logarithmic, and a long path is never collected into one row.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from fleetgrid.functions.geo import cell_id
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.sequences import preceding_sum
from fleetgrid.operators.skew import lookup_join, hot_key_threshold
from fleetgrid.operators.tracks import TRIP_GAP_SECONDS, gap_seconds, build_tracks
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import stage

_TRIP_KEYS = ["device", "trip"]
_START_KEYS = [*_TRIP_KEYS, "place"]
_SEGMENT_KEYS = [*_TRIP_KEYS, "stretch"]
_INITIAL_SEGMENT_LENGTH = 16
_SEGMENT_GROWTH_FACTOR = 4
_SHARES_PER_BUCKET = 8
_SAMPLES_PER_BUCKET = 128


def build_trip_paths(points: DataFrame) -> DataFrame:
    """Return the ``cell`` at each position ``place`` of each device's ``trip``, collapsing consecutive duplicates."""
    tracks = build_tracks(
        points.filter(is_moving()).withColumn("cell", cell_id())
    ).with_previous("gps_time", "cell")
    is_trip_start = isnull("before") | (gap_seconds() > TRIP_GAP_SECONDS)
    is_new_cell = is_trip_start | (col("cell") != col("before.cell"))
    numbered = tracks.annotate(
        trip=preceding_sum(is_trip_start.cast("int")),
        place=preceding_sum(is_new_cell.cast("int")),
    ).rows
    return (
        numbered.filter(is_new_cell)
        .withColumn("trip", col("trip") + is_trip_start.cast("int"))
        .select(*_START_KEYS, "cell")
    )


def mine_closed_routes(
    paths: DataFrame, min_devices: int, min_cells: int = 1
) -> DataFrame:
    """Return each closed frequent ``route`` with its ``devices`` and ``trips`` counts.

    A route is closed if no longer route that contains it has the same device count.
    """
    min_length = min_cells
    max_length = max(min_cells, _INITIAL_SEGMENT_LENGTH)
    routes_by_pass = []
    pending = _merge_segments(
        paths.select(*_START_KEYS, array("cell").alias("cells")), max_length
    )
    pending = pending.withColumn("offsets", expr("sequence(0, own - 1)"))
    while True:
        segments = stage(pending, starts=zeroifnull(F.sum(array_size("offsets"))))
        suffixes = segments.frame.selectExpr(
            "*", "explode(offsets) AS skipped"
        ).selectExpr(
            *_TRIP_KEYS,
            "place + skipped AS place",
            f"slice(cells, skipped + 1, {max_length}) AS ahead",
        )
        prefix_counts = _find_frequent_prefixes(
            suffixes, segments.measures["starts"], min_length, min_devices
        )
        frequent = stage(prefix_counts, open=count_if(size("route") == max_length))
        routes_by_pass.append(frequent.frame.withColumn("known", lit(min_length - 1)))
        if not frequent.measures["open"]:
            break
        # Hash collisions are harmless: they only carry extra candidates into the next pass.
        route_hashes = stage(
            frequent.frame.filter(size("route") == max_length).select(
                xxhash64("route").alias("head")
            )
        )
        suffix_hashes = suffixes.filter(size("ahead") == max_length).select(
            *_START_KEYS, xxhash64("ahead").alias("head")
        )
        min_length = max_length + 1
        max_length = max_length * _SEGMENT_GROWTH_FACTOR
        candidates = lookup_join(
            suffix_hashes, route_hashes, ["head"], "semi"
        ).withColumn("stretch", expr(f"place DIV {max_length}"))
        segment_candidates = stage(
            candidates.groupBy(*_SEGMENT_KEYS).agg(
                collect_list("place").alias("places")
            )
        ).frame
        fragments = segments.frame.selectExpr(
            *_START_KEYS, "slice(cells, 1, own) AS cells"
        )
        fragments = stage(
            lookup_join(
                fragments,
                stage(segment_candidates.select(*_TRIP_KEYS).distinct()),
                _TRIP_KEYS,
                "semi",
            )
        ).frame
        pending = _merge_segments(fragments, max_length).join(
            segment_candidates.hint("merge"), _SEGMENT_KEYS, "left"
        )
        pending = pending.withColumn(
            "offsets", expr("transform(places, start -> int(start - place))")
        ).drop("places")
        segments.discard()
    segments.discard()
    routes = reduce(DataFrame.unionByName, routes_by_pass)
    subroutes_sql = "slice(route, 1, known), slice(route, 1, size(route) - 1), slice(route, 2, size(route))"
    subroutes = routes.selectExpr(
        f"explode(array({subroutes_sql})) AS route", "devices"
    ).filter(size("route") >= min_cells)
    return routes.drop("known").join(
        subroutes.distinct().hint("merge"), ["route", "devices"], "anti"
    )


def _merge_segments(fragments: DataFrame, segment_length: int) -> DataFrame:
    """Merge path fragments into overlapping segments.

    ``cells`` holds the segment's ``own`` cells, at most ``segment_length``, followed by those of the next segment.
    """
    replicated = fragments.selectExpr("*", "explode(array(0, 1)) AS back")
    segments = replicated.groupBy(
        *_TRIP_KEYS, expr(f"place DIV {segment_length} - back AS stretch")
    ).agg(
        F.min("place").alias("place"),
        expr("int(sum(if(back = 0, size(cells), 0))) AS own"),
        expr("flatten(sort_array(collect_list(struct(place, cells))).cells) AS cells"),
    )
    return segments.filter("own > 0")


def _find_frequent_prefixes(
    suffixes: DataFrame, num_suffixes: int, min_length: int, min_devices: int
) -> DataFrame:
    """Return the frequent routes of at least ``min_length`` cells that are prefixes of the ``ahead`` arrays.

    A route may be omitted if it is a prefix of a longer one with the same device count. Suffixes with the same
    prefix hash ``head`` are counted in one bucket. Hot keys are instead exploded to one row per prefix and aggregated.
    """
    spark = suffixes.sparkSession
    suffixes = suffixes.filter(size("ahead") >= min_length)
    suffixes = suffixes.select(
        *_TRIP_KEYS, "ahead", xxhash64(F.slice("ahead", 1, min_length)).alias("head")
    )
    rows_per_bucket = _SHARES_PER_BUCKET * hot_key_threshold(spark, 0)
    num_buckets = max(
        4 * get_shuffle_partitions(spark), math.ceil(num_suffixes / rows_per_bucket)
    )
    sample_rate = min(1.0, _SAMPLES_PER_BUCKET / rows_per_bucket)
    hot_keys = stage(
        suffixes.sample(sample_rate, seed=0)
        .groupBy("head")
        .count()
        .filter(col("count") > sample_rate * rows_per_bucket)
    )
    if not hot_keys.rows:
        return _count_prefixes_by_bucket(suffixes, num_buckets, min_length, min_devices)
    hot_prefixes = lookup_join(suffixes, hot_keys, ["head"], "semi").selectExpr(
        *_TRIP_KEYS, "ahead", f"explode(sequence({min_length}, size(ahead))) AS length"
    )
    per_device = hot_prefixes.groupBy(
        expr("slice(ahead, 1, length) AS route"), "device"
    )
    per_route = per_device.agg(count_distinct("trip").alias("trips")).groupBy("route")
    hot_counts = per_route.agg(
        count("*").alias("devices"), F.sum("trips").alias("trips")
    )
    bucketed_counts = _count_prefixes_by_bucket(
        lookup_join(suffixes, hot_keys, ["head"], "anti"),
        num_buckets,
        min_length,
        min_devices,
    )
    return bucketed_counts.unionByName(hot_counts.filter(col("devices") >= min_devices))


def _count_prefixes_by_bucket(
    suffixes: DataFrame, num_buckets: int, min_length: int, min_devices: int
) -> DataFrame:
    """Count the prefixes in each bucket, extending them one cell at a time and pruning those below ``min_devices``."""

    def mark_run_starts(values: np.ndarray) -> np.ndarray:
        return np.append(True, values[1:] != values[:-1])

    def count_prefixes(bucket: pa.Table) -> pa.Table:
        suffix_array = bucket["ahead"].combine_chunks()
        trip_ids = bucket["trip"].to_numpy()
        cells = suffix_array.flatten()
        sizes = suffix_array.value_lengths().to_numpy()
        device_ids = (
            bucket["device"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        cell_codes = cells.dictionary_encode().indices.to_numpy()
        offsets = np.cumsum(sizes) - sizes
        # Stable sorts keep each route's rows ordered by device and trip, so a value change marks a new device or trip.
        rows = np.lexsort((trip_ids, device_ids))
        route_ids = np.zeros(len(sizes), np.int64)
        results = []
        prefix_stats = np.zeros((1, 4), np.int64)
        for length in range(1, sizes.max() + 1):
            keys = route_ids * len(cell_codes) + cell_codes[offsets[rows] + length - 1]
            order = np.argsort(keys, kind="stable")
            rows = rows[order]
            parent_ids = route_ids[order]
            is_new_route = mark_run_starts(keys[order])
            is_new_device = is_new_route | mark_run_starts(device_ids[rows])
            route_starts = np.flatnonzero(is_new_route)
            device_counts = np.add.reduceat(is_new_device, route_starts, dtype=np.int64)
            trip_counts = np.add.reduceat(
                is_new_device | mark_run_starts(trip_ids[rows]),
                route_starts,
                dtype=np.int64,
            )
            results.append(
                np.delete(
                    prefix_stats,
                    parent_ids[route_starts][
                        device_counts == prefix_stats[parent_ids[route_starts], 0]
                    ],
                    axis=0,
                )
            )
            is_frequent = device_counts >= min_devices
            route_ids = np.cumsum(is_new_route) - 1
            prefix_stats = np.column_stack(
                [
                    device_counts,
                    trip_counts,
                    offsets[rows[route_starts]],
                    np.full_like(route_starts, length),
                ]
            )[is_frequent]
            can_extend = is_frequent[route_ids] & (sizes[rows] > length)
            rows = rows[can_extend]
            route_ids = np.cumsum(is_frequent)[route_ids[can_extend]] - 1
            if not len(rows):
                break
        results = np.concatenate([*results, prefix_stats])
        device_counts, trip_counts, offsets, lengths = results[
            results[:, 3] >= min_length
        ].T
        list_offsets = np.append(0, np.cumsum(lengths))
        route_cells = cells.take(
            np.repeat(offsets - list_offsets[:-1], lengths)
            + np.arange(list_offsets[-1])
        )
        return pa.table(
            {
                "route": pa.ListArray.from_arrays(list_offsets, route_cells),
                "devices": device_counts,
                "trips": trip_counts,
            }
        )

    bucketed = suffixes.select(
        *_TRIP_KEYS, "ahead", pmod("head", lit(num_buckets)).alias("bucket")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        count_prefixes, "route array<bigint>, devices bigint, trips bigint"
    )
