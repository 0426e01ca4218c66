"""Approximate nearest-neighbour search over devices by cosine similarity of their counts per map square."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from fleetgrid.operators.overlap import explode_smaller_footprints, stage_pairs
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.sequences import Sequences
from fleetgrid.operators.skew import lookup_join, with_group_totals
from fleetgrid.sources.scratch import stage

_DRAWS_PER_ORDERING = 3


def find_nearest_profiles(
    counts: DataFrame, limit: int, orderings: int = 5
) -> DataFrame:
    """Return up to ``limit`` rows per ``device``, each with a similar ``neighbour`` and the exact ``cosine`` similarity.

    ``counts`` has ``device``, ``x``, ``y`` and ``count``. Only candidate selection is approximate, and more
    ``orderings`` improve recall. Any device that shares a square with another is guaranteed a neighbour.
    """
    counts = stage(counts.withColumnRenamed("device", "holder")).frame
    with_norm = with_group_totals(
        counts, ["holder"], size=count("*"), norm=sqrt(F.sum(F.pow("count", 2)))
    )
    profiles = stage(
        with_norm.selectExpr("holder", "x", "y", "size", "count / norm AS weight")
    )

    candidates = _sorted_neighbour_candidates(profiles.frame, orderings).unionByName(
        _top_per_square_candidates(profiles.frame, limit)
    )
    pairs = candidates.selectExpr(
        "least(one, other) AS first", "greatest(one, other) AS second"
    ).selectExpr(
        "first.holder AS a",
        "second.holder AS b",
        "first.size AS size_a",
        "second.size AS size_b",
    )
    terms = explode_smaller_footprints(stage_pairs(pairs), profiles)
    terms = terms.selectExpr("a", "b", "holder", "x", "y", "weight AS factor")
    similarities = (
        lookup_join(terms, profiles, ["holder", "x", "y"])
        .groupBy("a", "b")
        .agg(least(F.sum(col("factor") * col("weight")), lit(1.0)).alias("cosine"))
        .selectExpr("stack(2, a, b, b, a) AS (device, neighbour)", "cosine")
    )
    return top_per_group(
        similarities, ["device"], [desc("cosine"), "neighbour"], limit
    ).drop("place")


def _sorted_neighbour_candidates(profiles: DataFrame, orderings: int) -> DataFrame:
    """Sort profiles by weighted MinHash signature and pair each with its two predecessors in every ordering.

    Sampling favours high-weight squares and uses the same seeds for all profiles, so similar profiles sort
    together. Unlike bucketing, sorting bounds the number of pairs per profile even in dense areas.
    """

    def weighted_minhash(seed: int) -> str:
        uniform = f"(shiftrightunsigned(xxhash64(x, y, {seed}), 11) + 1) / pow(2, 53)"
        return f"min_by(xxhash64(x, y), -ln({uniform}) / (weight * weight))"

    hash_columns = [f"draw{i}" for i in range(_DRAWS_PER_ORDERING)]
    sort_keys = [
        struct(
            *[
                expr(weighted_minhash(ordering * len(hash_columns) + i)).alias(name)
                for i, name in enumerate(hash_columns)
            ]
        )
        for ordering in range(orderings)
    ]
    signatures = profiles.groupBy("holder", "size").agg(array(*sort_keys).alias("keys"))
    exploded = signatures.select(
        struct("holder", "size").alias("one"),
        posexplode("keys").alias("ordering", "key"),
    )
    sortable = stage(
        exploded.select(
            "one", "ordering", "key.*", xxhash64("one", "ordering").alias("tie")
        )
    ).frame
    ordered = Sequences.of(
        sortable, ["ordering", hash_columns[0]], [*hash_columns[1:], "tie"]
    )
    lagged = ordered.with_previous("one").with_previous("one", "before").rows
    return lagged.select(
        "one", explode(array("before.one", "before.before.one")).alias("other")
    ).dropna()


def _top_per_square_candidates(profiles: DataFrame, limit: int) -> DataFrame:
    """Pair each profile with its best matches, by partial dot product, among the top-weighted profiles in its squares."""
    weights = profiles.selectExpr("struct(holder, size) AS one", "x", "y", "weight")
    top_per_square = top_per_group(
        weights, ["x", "y"], [desc("weight"), "one"], limit + 1
    )
    partial_scores = (
        lookup_join(
            weights,
            stage(
                top_per_square.selectExpr("x", "y", "one AS other", "weight AS factor")
            ),
            ["x", "y"],
        )
        .filter("one != other")
        .groupBy("one", "other")
        .agg(F.sum(col("weight") * col("factor")).alias("promise"))
    )
    return top_per_group(
        partial_scores, ["one"], [desc("promise"), "other"], 2 * limit
    ).select("one", "other")
