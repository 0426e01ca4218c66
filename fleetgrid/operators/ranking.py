"""Top-N rows per group and exact order statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetgrid.operators.sequences import Sequences, group_total, preceding_sum
from fleetgrid.sources.scratch import stage

# The ranks of the two middle values, which are the same in a group of odd size.
LOWER_MEDIAN = "(size + 1) DIV 2"
UPPER_MEDIAN = "size DIV 2 + 1"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in the column ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows
    from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def compute_order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **ranks: str
) -> DataFrame:
    """Return one row per group with the exact value of ``value_col`` at each named rank.

    Ranks are 1-based SQL expressions over the group's ``size``. Equal values are pre-aggregated before
    sorting and, unlike with the built-in exact percentile, no group is held in memory.
    """
    value_counts = stage(df.groupBy(*group_cols, value_col).count()).frame
    weight = col("count")
    cumulative = Sequences.of(value_counts, group_cols, [value_col]).annotate(
        smaller=preceding_sum(weight), size=group_total(weight)
    )
    rank_aggs = [
        expr(f"max(if(smaller < {rank}, {value_col}, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return cumulative.rows.groupBy(*group_cols).agg(*rank_aggs)
