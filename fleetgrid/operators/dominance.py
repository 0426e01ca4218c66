"""Batch dominance counting: for each probe, count the points that are lower on every dimension.

Points and probes are ranked together on each dimension and the ranks are split into slabs of equal,
bounded size. A point that shares a slab with a probe is compared with it directly. All other points
are counted in bulk, using a binary decomposition of their slab indexes. This processes on the order of
``n log(n) ** (d - 1)`` rows, regardless of the number of matching pairs or tied values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from fleetgrid.functions.columns import integer_divide
from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import stage

_MAX_SLAB_ROWS = 4096


def count_dominated_points(
    points: DataFrame,
    probes: DataFrame,
    group_keys: Sequence[str],
    dimensions: Mapping[str, Column],
) -> DataFrame:
    """Add ``below`` to each probe: the total ``weight`` of the points in its group that are lower on all dimensions.

    ``dimensions`` maps each column to a condition on the probe that makes the comparison inclusive (``<=``).
    """
    combined = probes.withColumns(
        {"is_probe": lit(True), "weight": lit(0).cast("long")}
    ).unionByName(
        points.select(*group_keys, *dimensions, "weight", lit(False).alias("is_probe")),
        allowMissingColumns=True,
    )
    items = stage(combined.withColumn("item", monotonically_increasing_id()))
    ranked = stage(
        _rank_dimensions(items.frame, group_keys, dimensions),
        top=F.max(col("ranks")[0]),
    )

    rows_per_slab = min(2 * math.isqrt(items.rows) + 1, _MAX_SLAB_ROWS)
    with_slabs = ranked.frame.select(
        *group_keys,
        "item",
        "is_probe",
        "weight",
        *[col("ranks")[d].alias(f"rank{d}") for d in range(len(dimensions))],
        *[
            integer_divide(col("ranks")[d], rows_per_slab).alias(f"slab{d}")
            for d in range(len(dimensions))
        ],
    )
    last_slab = (ranked.measures["top"] or 0) // rows_per_slab
    partial_weights = _count_in_same_slab(with_slabs, group_keys, len(dimensions))
    if last_slab:
        partial_weights = partial_weights.unionByName(
            _count_in_lower_slabs(with_slabs, group_keys, len(dimensions), last_slab)
        )
    totals = partial_weights.groupBy("item").agg(F.sum("weight").alias("below"))
    with_totals = items.frame.filter("is_probe").join(totals, "item", "left")
    return with_totals.select(*probes.columns, coalesce("below", lit(0)).alias("below"))


def _rank_dimensions(
    items: DataFrame, group_keys: Sequence[str], dimensions: Mapping[str, Column]
) -> DataFrame:
    """Replace the values with unique ``ranks``. A probe sorts after tied points only if the comparison is inclusive."""
    per_dimension = [
        struct(
            lit(d).alias("dimension"),
            col(name).alias("value"),
            when(~col("is_probe"), 0).when(is_inclusive, 1).otherwise(-1).alias("tie"),
        )
        for d, (name, is_inclusive) in enumerate(dimensions.items())
    ]
    unpivoted = items.select(
        *group_keys, "item", "is_probe", "weight", inline(array(*per_dimension))
    )
    ordered = Sequences.of(
        unpivoted, [*group_keys, "dimension"], ["value", "tie", "item"]
    )
    ranks = [
        F.max(when(col("dimension") == d, col("rank"))) for d in range(len(dimensions))
    ]
    return (
        ordered.annotate(rank=preceding_sum(lit(1)))
        .rows.groupBy(*group_keys, "item", "is_probe", "weight")
        .agg(array(*ranks).alias("ranks"))
    )


def _count_in_same_slab(
    items: DataFrame, group_keys: Sequence[str], num_dimensions: int
) -> DataFrame:
    """Return the weights of dominated points that share a slab with the probe, matching on the first shared slab only."""
    join_keys = [*group_keys, "dimension", "slab"]
    slabs = array(*[f"slab{d}" for d in range(num_dimensions)])
    by_slab = items.select("*", posexplode(slabs).alias("dimension", "slab"))
    by_slab = by_slab.repartition(
        get_shuffle_partitions(items.sparkSession), *join_keys
    )
    conditions = [f"point.{key} = probe.{key}" for key in join_keys]
    for d in range(num_dimensions):
        conditions.append(f"point.rank{d} < probe.rank{d}")
        conditions.append(f"(probe.dimension <= {d} OR point.slab{d} < probe.slab{d})")
    probes = by_slab.filter("is_probe").alias("probe")
    points = by_slab.filter("NOT is_probe").alias("point")
    return probes.join(points, expr(" AND ".join(conditions))).select(
        "probe.item", "point.weight"
    )


def _count_in_lower_slabs(
    items: DataFrame, group_keys: Sequence[str], num_dimensions: int, last_slab: int
) -> DataFrame:
    """Return partial weight sums of the points whose slab is below the probe's on every dimension."""
    boundary_cols = [f"cut{d}" for d in range(1, num_dimensions)]
    items = items.repartition(get_shuffle_partitions(items.sparkSession), "item")
    for d, boundary_col in enumerate(boundary_cols, start=1):
        items = items.withColumn(
            boundary_col, explode(_slab_boundaries(f"slab{d}", last_slab))
        ).filter(col(boundary_col) <= last_slab)
    running_totals = Sequences.of(
        items.select(
            *group_keys,
            *boundary_cols,
            "slab0",
            (~col("is_probe")).alias("is_point"),
            "item",
            "weight",
        ),
        [*group_keys, *boundary_cols],
        ["slab0", "is_point"],
    ).annotate(passed=preceding_sum(col("weight")))
    return running_totals.rows.filter("NOT is_point").select(
        "item", col("passed").alias("weight")
    )


def _slab_boundaries(slab_col: str, last_slab: int) -> Column:
    """Return an array of the slab boundaries above a point, or at and below a probe, with null in unused slots.

    A point in slab ``a`` and a probe in slab ``b`` share exactly one boundary if ``a < b``: ``b`` truncated at the
    most significant bit in which the two differ. They share none if ``a >= b``.
    """
    boundaries = [
        f"shiftleft(shiftright({slab_col}, {bit}) | 1, {bit})"
        for bit in range(last_slab.bit_length())
    ]
    masked = [
        f"if((getbit({slab_col}, {bit}) = 1) = is_probe, {boundary}, NULL)"
        for bit, boundary in enumerate(boundaries)
    ]
    return array(*map(expr, masked))
