"""Hot key detection and skew-aware joins.

A key is *hot* if its row count exceeds the *hot key threshold* (``SHARE`` in the constants below): half
the rows a shuffle task would receive with evenly distributed keys. A hot key is divided into *splits*
of one eighth of the threshold, so that tasks stay balanced even though the splits are hash partitioned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import StagedTable, stage

# Session config key for the minimum hot key threshold. Keys with at most this many rows are never split.
MIN_SHARE_SETTING = "spark.fleetgrid.minShareRows"

_DEFAULT_MIN_SHARE_ROWS = 50_000
_SHARES_PER_TASK = 2
_MAX_SHARES = 8192
_PARTS_PER_SHARE = 8
_SAMPLES_PER_SHARE = 128
_PAIRING_BLOCK_ROWS = 512


@dataclass(frozen=True)
class HotKeys:
    """A table with one row per hot key and its split count, ``_parts``, which is at most ``most_parts``.

    The total number of splits is bounded at about 65,536 regardless of data size. The table is
    therefore collected and broadcast as a literal, so every plan branch and every retried task sees
    the same data. It only affects load balancing, never results.
    """

    table: DataFrame
    keys: tuple[str, ...]
    most_parts: int

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> "HotKeys | None":
        """Estimate the hot keys by sampling ``rows`` in a single pass. Return None if there are none.

        With ``order_by``, each key also gets ``_fences``: sorted range boundaries sampled from its rows.
        Split ``k`` starts after boundary ``k``, except split 0, which starts at the key's first row.
        """
        spark = rows.sparkSession
        fraction = min(1.0, _SAMPLES_PER_SHARE / hot_key_threshold(spark, 0))
        sample = stage(rows.sample(fraction, seed=0).select(*keys, *order_by))
        try:
            sample_threshold = fraction * hot_key_threshold(
                spark, sample.rows / fraction
            )
            if sample.rows <= sample_threshold:
                return None
            # Downsampling to a fixed threshold caps the whole sample at about a million rows.
            subsample_threshold = min(_SAMPLES_PER_SHARE, sample_threshold)
            samples_per_split = math.ceil(subsample_threshold / _PARTS_PER_SHARE)
            agg_exprs = [
                count("*").alias("_rows"),
                ceil(count("*") / samples_per_split).alias("_parts"),
            ]
            if order_by:
                sorted_values = array_sort(collect_list(struct(*order_by)))
                agg_exprs.append(
                    F.filter(
                        sorted_values, lambda _, i: i % samples_per_split == 0
                    ).alias("_fences")
                )
            key_stats_df = (
                sample.frame.sample(subsample_threshold / sample_threshold, seed=1)
                .groupBy(*keys)
                .agg(*agg_exprs)
            )
            return cls._fixed(
                key_stats_df.filter(col("_rows") > subsample_threshold).drop("_rows"),
                keys,
            )
        finally:
            sample.discard()

    @classmethod
    def counted(
        cls, counts_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys | None":
        """Find the hot keys from a table with one row count per key. Return None if there are none."""
        threshold = hot_key_threshold(
            counts_df.sparkSession,
            counts_df.select(zeroifnull(F.sum(count_col))).first()[0],
        )
        num_splits = ceil(col(count_col) * _PARTS_PER_SHARE / threshold).alias("_parts")
        return cls._fixed(
            counts_df.filter(col(count_col) > threshold).select(*keys, num_splits), keys
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join the hot key table to ``rows``. The added columns are null for keys that are not hot."""
        key_aliases = {key: f"_hot_{key}" for key in self.keys}
        join_condition = [equal_null(*pair) for pair in key_aliases.items()]
        return rows.join(
            broadcast(self.table.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        ).drop(*key_aliases.values())

    @classmethod
    def _fixed(cls, hot_keys_df: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        arrow_table = hot_keys_df.toArrow()
        if not arrow_table.num_rows:
            return None
        local_df = hot_keys_df.sparkSession.createDataFrame(
            arrow_table, hot_keys_df.schema
        )
        return cls(local_df, tuple(keys), max(arrow_table["_parts"].to_pylist()))


def lookup_join(
    rows: DataFrame,
    lookup: StagedTable,
    keys: Sequence[str],
    how: str = "inner",
    key_size: str | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup table is broadcast only if its measured size allows it. Otherwise this is a shuffle join
    with salted hot keys. Hot keys are detected by sampling ``rows``, unless the lookup table has one
    row per key and its ``key_size`` column already holds that key's row count in ``rows``. Streaming
    DataFrames are never sampled.
    """
    keys = list(keys)
    if lookup.is_broadcastable:
        return rows.join(broadcast(lookup.frame), keys, how)
    if key_size is not None:
        hot_keys = HotKeys.counted(lookup.frame, keys, key_size)
    else:
        hot_keys = None if rows.isStreaming else HotKeys.sampled(rows, keys)
    # Always set a join hint, or Spark might broadcast the table based on its compressed file size.
    # A shuffle hash join avoids sorting all rows, but is only safe with unique keys and a measured size.
    can_hash_join = key_size is not None and lookup.fits_in_memory(
        parts=get_shuffle_partitions(rows.sparkSession)
    )
    strategy = "shuffle_hash" if can_hash_join else "merge"
    if hot_keys is None:
        return rows.join(lookup.frame.hint(strategy), keys, how)
    salted_df, replicated_df = _salt_hot_keys(rows, lookup.frame, hot_keys)
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def staged_join(
    left: StagedTable, right: StagedTable, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` with the smaller table as the lookup side."""
    smaller, larger = sorted([left, right], key=lambda table: table.memory_bytes)
    return lookup_join(larger.frame, smaller, keys)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, without shuffling a whole group to one task as a window would."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    group_totals = stage(rows.groupBy(*keys).agg(count("*").alias("_size"), *agg_exprs))
    return lookup_join(rows, group_totals, keys, key_size="_size").drop("_size")


def find_hot_devices(rows: DataFrame, max_rows: int) -> StagedTable:
    """Return the devices with more than ``max_rows`` rows, too many to compare with each of the device's points."""
    return stage(
        rows.groupBy("device").count().filter(col("count") > max_rows).select("device")
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    count_col: str,
    condition: Column,
) -> DataFrame:
    """Run a many-to-many join on ``keys``, keeping the pairs that satisfy ``condition``.

    On both sides, ``count_col`` must hold the key's left-side row count. Left rows are hashed into
    blocks of bounded size that are spread across tasks. The sides are aliased ``a`` and ``b``.
    """
    num_blocks = ceil(col(count_col) / _PAIRING_BLOCK_ROWS)
    a = left.withColumn("_block", pmod(xxhash64(*left.columns), num_blocks)).alias("a")
    b = right.withColumn("_block", explode(sequence(lit(0), num_blocks - 1))).alias("b")
    num_partitions = get_shuffle_partitions(left.sparkSession)
    keys = [*keys, "_block"]
    key_conditions = [col(f"a.{key}") == col(f"b.{key}") for key in keys]
    return a.repartition(num_partitions, *keys).join(
        b.repartition(num_partitions, *keys), [*key_conditions, condition]
    )


def repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Repartition numbered lines before expensive parsing if there are too few input files to use all cores."""
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism, "file_path", "line_no")
        if len(lines_df.inputFiles()) < parallelism
        else lines_df
    )


def hot_key_threshold(spark: SparkSession, total_rows: float) -> int:
    """Return the row count above which a key is hot in a table of ``total_rows`` rows."""
    min_threshold = int(spark.conf.get(MIN_SHARE_SETTING, str(_DEFAULT_MIN_SHARE_ROWS)))
    return max(
        min_threshold,
        math.ceil(
            total_rows
            / min(_SHARES_PER_TASK * get_shuffle_partitions(spark), _MAX_SHARES)
        ),
    )


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key, and replicate only that key's lookup rows for each salt value.

    The salt is a hash of the row and its input partition ID. This spreads even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    num_splits = coalesce("_parts", lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), num_splits)
    salted_df = hot_keys.attach(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = hot_keys.attach(lookup_df).select(
        *lookup_df.columns, explode(sequence(lit(0), num_splits - 1)).alias("_salt")
    )
    return salted_df, replicated_df
