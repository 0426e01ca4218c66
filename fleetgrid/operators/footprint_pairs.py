"""Jaccard similarity self-join on footprints, verified inside tasks so that only matching pairs become rows.

Uses prefix filtering: with squares sorted by ascending frequency, two similar footprints share a square in their
prefixes. Each footprint is replicated, as one array, to every map area that contains a prefix square, and a pair is
emitted only by the area of its rarest common square. Skewed areas are hashed into blocks, at most two per group.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from fleetgrid.functions.geo import encode_square_id
from fleetgrid.operators.skew import hot_key_threshold, with_group_totals
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import stage

_AREA_WIDTH = 64
_SHARES_PER_BLOCK = 10
_SIGNATURE_WORDS = 4


def find_similar_pairs_by_area(squares: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the holder pairs ``a``, ``b`` with a Jaccard similarity (``shared / combined``) of at least ``threshold``.

    ``squares`` contains the distinct ``x``, ``y`` of each ``holder``. Each holder's squares must fit in a single row.
    """
    spark = squares.sparkSession
    with_frequency = with_group_totals(
        squares.select("holder", encode_square_id().alias("square")),
        ["square"],
        holders=count("*"),
    )
    # Squares unique to one holder cannot be shared, so they only count towards the footprint size.
    sorted_squares = expr(
        "sort_array(collect_list(if(holders > 1, struct(holders, square), NULL))).square AS squares"
    )
    footprints = stage(
        with_frequency.groupBy("holder").agg(count("*").alias("size"), sorted_squares)
    ).frame

    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefix = expr(
        f"slice(squares, 1, int(greatest(0, size(squares) - {min_overlap} + 1)))"
    )
    # Masking out the low bits of x and y turns a square ID into its area ID.
    max_offset = lit(_AREA_WIDTH - 1).cast("long")
    origin = lit(0).cast("long")
    footprints = footprints.withColumn(
        "area_mask",
        bitwise_not(
            encode_square_id(max_offset, max_offset) - encode_square_id(origin, origin)
        ),
    )
    areas = array_distinct(
        transform(prefix, lambda square: square.bitwiseAND(col("area_mask")))
    )
    by_area = with_group_totals(
        footprints.withColumn("area", explode(areas)), ["area"], load=F.sum("size")
    )

    num_blocks = ceil(col("load") / (_SHARES_PER_BLOCK * hot_key_threshold(spark, 0)))
    replicated = by_area.withColumn("block", pmod(xxhash64("holder"), num_blocks))
    replicated = replicated.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    replicated = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    group_keys = ["area", "low", "high"]
    holder_type = squares.schema["holder"].dataType.simpleString()
    grouped = (
        replicated.drop("load", "other")
        .repartition(get_shuffle_partitions(spark), *group_keys)
        .groupBy(*group_keys)
    )
    return grouped.applyInArrow(
        _make_block_matcher(threshold),
        f"a {holder_type}, b {holder_type}, shared bigint, combined bigint",
    )


def _make_block_matcher(threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that finds similar pairs within one block of an area, or across two."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    popcount_table = np.array([value.bit_count() for value in range(1 << 16)], np.uint8)

    def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
            lengths.sum()
        )

    def match_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        area, area_mask, low_block, high_block = (
            table[name][0].as_py() for name in ("area", "area_mask", "low", "high")
        )
        square_lists = table["squares"].combine_chunks()
        sizes = table["size"].to_numpy()
        squares = square_lists.flatten()
        lengths = square_lists.value_lengths().to_numpy()
        codes = squares.dictionary_encode().indices.to_numpy()
        in_area = squares.to_numpy() & area_mask == area
        row_ids = np.repeat(np.arange(len(sizes)), lengths)
        ends = np.cumsum(lengths)
        bitmaps = np.zeros((len(sizes), 64 * _SIGNATURE_WORDS), bool)
        bitmaps[row_ids, codes % bitmaps.shape[1]] = True
        signatures = np.packbits(bitmaps, axis=1).view(np.uint16)

        # Positional filter: the largest footprint that can still match if this square is the rarest one in common.
        max_match_sizes = (ends[row_ids] - np.arange(len(row_ids))) * (
            numerator + denominator
        ) // numerator - sizes[row_ids]
        side = (table["block"].to_numpy() != low_block)[row_ids]
        index_keys = (2 * codes.astype(np.int64) + side) * len(sizes) + row_ids
        indexed = np.flatnonzero(in_area & (max_match_sizes >= sizes[row_ids]))
        indexed = indexed[np.argsort(index_keys[indexed])]
        index_keys = index_keys[indexed]
        index_rows = row_ids[indexed]
        index_max_sizes = max_match_sizes[indexed]
        probe_keys = (
            2 * codes.astype(np.int64) + (side ^ (low_block != high_block))
        ) * len(sizes)
        hit_starts = np.searchsorted(
            index_keys,
            probe_keys
            + np.searchsorted(sizes * denominator, sizes * numerator)[row_ids],
        )
        hit_ends = np.searchsorted(
            index_keys,
            probe_keys
            + np.minimum(row_ids, np.searchsorted(sizes, max_match_sizes, "right")),
        )
        hit_counts = np.maximum(hit_ends - hit_starts, 0)

        matches = [np.empty((0, 3), np.int64)]
        in_probe = np.zeros(len(codes), bool)
        for b in np.unique(row_ids[hit_counts > 0]):
            probe_slice = slice(ends[b] - lengths[b], ends[b])
            hits = concat_ranges(hit_starts[probe_slice], hit_counts[probe_slice])
            a = index_rows[hits][index_max_sizes[hits] >= sizes[b]]
            hamming_distance = popcount_table.take(
                signatures.take(a, axis=0) ^ signatures[b]
            ).sum(axis=1, dtype=np.int64)
            a = np.unique(
                a[
                    hamming_distance * (denominator + numerator)
                    <= (sizes[a] + sizes[b]) * (denominator - numerator)
                ]
            )
            if not len(a):
                continue
            candidate_offsets = concat_ranges(ends[a] - lengths[a], lengths[a])
            in_probe[codes[probe_slice]] = True
            common_offsets = candidate_offsets[in_probe[codes[candidate_offsets]]]
            in_probe[codes[probe_slice]] = False
            rarest_idx = np.searchsorted(common_offsets, ends[a] - lengths[a])
            shared = np.searchsorted(common_offsets, ends[a]) - rarest_idx
            is_match = in_area[common_offsets[rarest_idx]] & (
                shared * denominator >= (sizes[a] + sizes[b] - shared) * numerator
            )
            matches.append(np.column_stack([a, np.full_like(a, b), shared])[is_match])
        a, b, shared = np.concatenate(matches).T
        holders = {"a": table["holder"].take(a), "b": table["holder"].take(b)}
        return pa.table(
            {**holders, "shared": shared, "combined": sizes[a] + sizes[b] - shared}
        )

    return match_blocks
