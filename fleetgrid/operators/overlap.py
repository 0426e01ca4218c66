"""Exact set-similarity and co-location joins on devices or users that avoid a cross join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from fleetgrid.operators.footprint_pairs import find_similar_pairs_by_area
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.operators.skew import (
    blocked_join,
    lookup_join,
    staged_join,
    with_group_totals,
)
from fleetgrid.sources.scratch import StagedTable, stage

_SQUARE = ["x", "y"]
_MEETING = ["slot", "x", "y"]
_SIGNATURE_WORDS = 4
_SMALL_CROWD = 32
_BANDS_PER_DOUBLING = 2
_MAX_LISTED_SQUARES = 4096


def stage_pairs(pairs: DataFrame) -> StagedTable:
    """Deduplicate and stage holder pairs ``a``, ``b``, whose footprints have ``size_a`` and ``size_b`` squares."""
    return stage(
        pairs.distinct().selectExpr("*", "if(size_a <= size_b, a, b) AS holder")
    )


def explode_smaller_footprints(
    pairs: StagedTable, footprints: StagedTable
) -> DataFrame:
    """Return one row per pair and square of its smaller footprint, with ``holder`` set to the other side for lookup.

    ``footprints`` contains the distinct ``x``, ``y`` of each ``holder``. Expanding the smaller side avoids
    replicating a very large footprint for each small one it is paired with.
    """
    return staged_join(pairs, footprints, ["holder"]).withColumn(
        "holder", expr("if(size_a <= size_b, b, a)")
    )


def count_shared_squares(pairs: StagedTable, footprints: StagedTable) -> DataFrame:
    """Return the pairs whose footprints intersect, with the intersection size as ``shared``."""
    probes = explode_smaller_footprints(pairs, footprints)
    matches = lookup_join(probes, footprints, ["holder", *_SQUARE], "semi")
    return matches.groupBy("a", "b", "size_a", "size_b").agg(count("*").alias("shared"))


def find_similar_footprints(
    footprints: StagedTable, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the holder pairs ``a``, ``b`` with a Jaccard similarity (``shared / combined``) of at least ``threshold``.

    Identical footprints, such as those of a depot's fleet, are deduplicated first so they are compared only once.
    Footprints are compared as arrays, except for oversized ones, which are joined on individual squares.
    """
    checksums = [bit_xor(xxhash64(lit(seed), *_SQUARE)) for seed in (0, 1)]
    holders = footprints.frame.groupBy("holder").agg(
        count("*").alias("size"), array(*checksums).alias("checksum")
    )
    holders = stage(holders.filter(col("size") >= min_size)).frame
    duplicate_groups = stage(
        with_group_totals(
            holders, ["size", "checksum"], first=F.min("holder"), crowd=count("*")
        )
    )
    representatives = duplicate_groups.frame.filter("holder = first")

    sizes = stage(
        representatives.select("holder", "size"),
        outsized=count_if(col("size") > _MAX_LISTED_SQUARES),
    )
    deduplicated = stage(
        lookup_join(footprints.frame, sizes, ["holder"], key_size="size")
    ).frame
    identical_pairs = representatives.filter("crowd > 1").selectExpr(
        "first AS a", "first AS b", "size AS shared", "size AS combined"
    )
    pairs = find_similar_pairs_by_area(
        deduplicated.filter(col("size") <= _MAX_LISTED_SQUARES), threshold
    ).unionByName(identical_pairs)
    if sizes.measures["outsized"]:
        large_footprints = deduplicated.filter(
            _meets_threshold("size", threshold, f"{_MAX_LISTED_SQUARES}L")
        ).drop("size")
        pairs = pairs.unionByName(
            _find_oversized_pairs(large_footprints, footprints, threshold)
        )
    members = duplicate_groups.frame.select("first", "holder", "crowd")
    left_expanded = staged_join(
        stage(pairs),
        stage(members.selectExpr("first AS a", "holder AS partner")),
        ["a"],
    )
    group_sizes = stage(representatives.select("first", "crowd"))
    left_expanded = lookup_join(
        left_expanded.withColumnsRenamed({"a": "partners_first", "b": "first"}),
        group_sizes,
        ["first"],
    )
    is_unique_pair = expr("b.partners_first != a.first OR b.partner < a.holder")
    expanded = blocked_join(members, left_expanded, ["first"], "crowd", is_unique_pair)
    return expanded.selectExpr("b.partner AS a", "a.holder AS b", "shared", "combined")


def _find_oversized_pairs(
    large_footprints: DataFrame, footprints: StagedTable, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs in ``large_footprints`` whose larger side exceeds ``_MAX_LISTED_SQUARES``.

    Uses prefix filtering: with squares sorted by ascending frequency, two similar footprints must share a square
    in their prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection"). This keeps frequent
    squares out of the join. The join key also includes a size band, so footprints of very different sizes never
    match. A bitmap signature filter in the join condition prunes most remaining candidates.
    """
    bit_index = "pmod(x, 16) * 16 + pmod(y, 16)"
    signature_words = {
        f"word{word}": expr(
            f"bit_or(if(({bit_index}) DIV 64 = {word}, shiftleft(1L, int(({bit_index}) % 64)), 0))"
        )
        for word in range(_SIGNATURE_WORDS)
    }
    squares = with_group_totals(
        large_footprints, ["holder"], size=count("*"), **signature_words
    )
    squares = with_group_totals(squares, _SQUARE, holders=count("*"))
    ranked = (
        Sequences.of(squares, ["holder"], ["holders", *_SQUARE])
        .annotate(rarer=preceding_sum(lit(1)))
        .rows
    )

    # The larger side must share at least `threshold` of its squares; the smaller shares more, so its prefix is shorter.
    prefixes = stage(
        ranked.filter(_meets_threshold("size - rarer", threshold, "size"))
    ).frame
    smaller_side = prefixes.filter(
        _meets_threshold("size - rarer", 2 * threshold / (1 + threshold), "size")
    )
    min_match_size = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    larger_side = prefixes.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band("size")))
    )
    smaller_side, join_keys = smaller_side.withColumn("band", _size_band("size")), [
        *_SQUARE,
        "band",
    ]
    key_counts = stage(smaller_side.groupBy(*join_keys).agg(count("*").alias("crowd")))

    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in signature_words
    )
    total_size = "a.size + b.size"
    min_overlap_ratio = threshold / (1 + threshold)
    is_candidate = (
        expr("a.size < b.size OR (a.size = b.size AND a.holder < b.holder)")
        & (col("b.size") > _MAX_LISTED_SQUARES)
        & _meets_threshold(
            "least(a.size - a.rarer, b.size - b.rarer)", min_overlap_ratio, total_size
        )
        & _meets_threshold(
            f"{total_size} - ({hamming_distance})", 2 * min_overlap_ratio, total_size
        )
    )
    sides = [
        lookup_join(side, key_counts, join_keys, key_size="crowd")
        for side in (smaller_side, larger_side)
    ]
    candidates = blocked_join(*sides, join_keys, "crowd", is_candidate).selectExpr(
        "a.holder AS a", "b.holder AS b", "a.size AS size_a", "b.size AS size_b"
    )
    overlaps = count_shared_squares(stage_pairs(candidates), footprints)
    with_union_size = overlaps.selectExpr(
        "a", "b", "shared", "size_a + size_b - shared AS combined"
    )
    return with_union_size.filter(_meets_threshold("shared", threshold, "combined"))


def find_colocated_pairs(observations: DataFrame, min_slots: int) -> DataFrame:
    """Return the device pairs ``a < b`` observed in the same square in at least ``min_slots`` time slots.

    ``observations`` has ``device``, ``slot``, ``x`` and ``y``. The self-join skips each device's ``min_slots - 1``
    largest (slot, square) groups, unless they are small. A qualifying pair also co-occurs outside those groups, so
    the skipped ones are checked by lookup afterwards. Hot keys from a stadium or a clock reset thus generate no pairs.
    """
    observations = stage(observations.distinct()).frame
    group_sizes = stage(
        observations.groupBy(*_MEETING)
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    colocated = lookup_join(observations, group_sizes, _MEETING, key_size="crowd")
    colocated = colocated.withColumn("rank", struct("crowd", *_MEETING))
    largest_groups = top_per_group(colocated, ["device"], [desc("rank")], min_slots)
    cutoffs = stage(
        largest_groups.filter(col("place") == min_slots).selectExpr(
            "device", "rank AS cutoff"
        )
    )
    is_deferred = f"rank > cutoff AND crowd > {_SMALL_CROWD} AS is_deferred"
    eligible = stage(
        lookup_join(colocated, cutoffs, ["device"]).selectExpr(
            "device", *_MEETING, "crowd", is_deferred
        ),
        deferred=count_if("is_deferred"),
    )

    join_input = eligible.frame.filter("NOT is_deferred")
    cooccurrences = blocked_join(
        join_input, join_input, _MEETING, "crowd", expr("a.device < b.device")
    )
    cooccurrences = cooccurrences.selectExpr("a.device AS a", "b.device AS b", "a.slot")
    if eligible.measures["deferred"]:
        cooccurrences = stage(cooccurrences).frame
        candidates = (
            cooccurrences.select("a", "b")
            .distinct()
            .selectExpr("*", "stack(2, a, b, b, a) AS (device, other)")
        )
        deferred = stage(
            eligible.frame.filter("is_deferred").select("device", *_MEETING)
        )
        probes = lookup_join(candidates, deferred, ["device"]).withColumn(
            "device", col("other")
        )
        confirmed = lookup_join(probes, eligible, ["device", *_MEETING], "semi")
        cooccurrences = cooccurrences.unionByName(
            confirmed.select(*cooccurrences.columns)
        )
    pair_stats = cooccurrences.groupBy("a", "b").agg(
        count_distinct("slot").alias("slots"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    return pair_stats.filter(col("slots") >= min_slots)


def _size_band(size: str) -> Column:
    return expr(f"floor(log2({size}) * {_BANDS_PER_DOUBLING})")


def _meets_threshold(amount: str, fraction: Fraction, total: str) -> Column:
    """Check whether ``amount`` is at least ``fraction`` of ``total``, using exact integer arithmetic."""
    return expr(
        f"({amount}) * {fraction.denominator} >= ({total}) * {fraction.numerator}"
    )
