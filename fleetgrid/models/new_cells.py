"""Recommends map cells that a vehicle has not visited yet but is likely to."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    inline,
    lit,
)

from fleetgrid.functions.geo import CELLS_PER_DEGREE, neighbour_offsets, square
from fleetgrid.models.periods import TRAINING_END
from fleetgrid.operators.fixes import track_points
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import StagedTable, stage
from fleetgrid.sources.tables import TableReader


def rank_unvisited_cells(
    points_df: DataFrame, training_end: datetime, limit: int
) -> DataFrame:
    """Rank up to ``limit`` cells per device that only other devices visited before ``training_end``, likeliest first.

    Uses a gravity model: a cell's score is the number of devices that visited it, weighted by the device's
    own activity in the adjacent cells. If there are too few adjacent candidates, the list is padded with
    the most popular cells overall.
    """
    training_df = points_df.filter(col("gps_time") < lit(training_end)).withColumns(
        square(CELLS_PER_DEGREE)
    )
    visited_df = stage(training_df.groupBy("device", "x", "y").count()).frame
    popularity = _rank_cells_by_popularity(visited_df)
    neighbours_df = visited_df.select("*", inline(neighbour_offsets(1))).selectExpr(
        "device",
        "x + dx AS x",
        "y + dy AS y",
        "log1p(count) AS pull",
        "dx = 0 AND dy = 0 AS is_own",
    )
    unvisited_df = (
        neighbours_df.unionByName(
            _select_popular_candidates(visited_df, popularity, limit),
            allowMissingColumns=True,
        )
        .groupBy("device", "x", "y")
        .agg(expr("sum(floor(pull * 1e6)) AS pull"), count_if("is_own").alias("own"))
        .filter("own = 0")
    )
    order = [desc_nulls_last(col("pull") * col("devices")), "rank"]
    top_df = top_per_group(
        lookup_join(unvisited_df, popularity, ["x", "y"], key_size="devices"),
        ["device"],
        order,
        limit,
    )
    return top_df.select("device", "place", "x", "y")


def recommend_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five new map cells that each vehicle is most likely to visit after the training period."""
    return rank_unvisited_cells(
        track_points(TableReader(spark, data_dir).flat_fixes()), TRAINING_END, limit=5
    )


def _rank_cells_by_popularity(visited_df: DataFrame) -> StagedTable:
    """Return each visited cell with its number of ``devices`` and its zero-based ``rank``, most popular first."""
    cells_df = stage(
        visited_df.groupBy("x", "y").agg(count("*").alias("devices"))
    ).frame
    by_popularity = Sequences.of(
        cells_df.selectExpr("*", "0 AS fleet", "-devices AS disuse"),
        ["fleet"],
        ["disuse", "x", "y"],
    )
    return stage(
        by_popularity.annotate(rank=preceding_sum(lit(1))).rows.select(
            "rank", "x", "y", "devices"
        )
    )


def _select_popular_candidates(
    visited_df: DataFrame, popularity: StagedTable, limit: int
) -> DataFrame:
    """Select enough of the most popular cells per device that ``limit`` remain after excluding its visited cells."""
    ranks_df = (
        visited_df.groupBy("device")
        .count()
        .selectExpr("device", f"explode(sequence(0, count + {limit - 1})) AS rank")
    )
    return lookup_join(ranks_df, popularity, ["rank"]).select("device", "x", "y")
