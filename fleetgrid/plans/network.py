"""Graph analysis of the road network inferred from device transitions between map cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, isnotnull

from fleetgrid.functions.clock import MICROS_PER_SECOND, micros_between
from fleetgrid.functions.geo import decode_square_id
from fleetgrid.operators.fixes import track_points
from fleetgrid.operators.graphs import page_rank
from fleetgrid.operators.ranking import LOWER_MEDIAN, compute_order_statistics
from fleetgrid.operators.routes import compute_shortest_paths
from fleetgrid.operators.tracks import find_cell_entries, visits
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader


def rank_cells(gps_points: DataFrame, iterations: int) -> DataFrame:
    """Compute the PageRank ``score`` of each visited cell, weighting edges by their distinct device count."""
    grouped_transitions = find_cell_entries(gps_points).groupBy(
        col("before.cell").alias("a"), col("cell").alias("b")
    )
    edges = stage(
        grouped_transitions.agg(count_distinct("device").alias("weight"))
    ).frame
    scores = page_rank(
        edges.selectExpr("b AS node").distinct(),
        edges.filter(isnotnull("a")),
        iterations,
    )
    return scores.select(*decode_square_id("node"), "score")


def compute_times_from_busiest_cell(
    gps_points: DataFrame, min_seconds: int = 1, max_seconds: int = 600
) -> DataFrame:
    """Compute the minimum ``travel_seconds`` from the cell with the most devices to each reachable cell.

    An edge's cost is the lower median of the durations between entering one cell and entering the next.
    Durations outside ``[min_seconds, max_seconds]`` are ignored.
    """
    cell_entries = visits(gps_points)
    duration_micros = micros_between("before.gps_time", "gps_time").alias("took")
    transitions = cell_entries.select(
        col("before.cell").alias("a"), col("cell").alias("b"), duration_micros
    )
    valid_transitions = transitions.filter(
        col("took").between(
            min_seconds * MICROS_PER_SECOND, max_seconds * MICROS_PER_SECOND
        )
    )
    edges = compute_order_statistics(
        valid_transitions, ["a", "b"], "took", cost=LOWER_MEDIAN
    )
    device_counts = cell_entries.groupBy("cell").agg(
        count_distinct("device").alias("devices")
    )
    path_costs = compute_shortest_paths(
        edges, starts=device_counts.orderBy(desc("devices"), "cell").limit(1)
    )
    return path_costs.select(
        *decode_square_id("cell"),
        (col("cost") / MICROS_PER_SECOND).alias("travel_seconds")
    )


def cell_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank map cells by their centrality in the fleet's transition graph."""
    return rank_cells(
        track_points(TableReader(spark, data_dir).flat_fixes()), iterations=20
    )


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest observed travel time from the busiest map cell to every reachable cell."""
    return compute_times_from_busiest_cell(
        track_points(TableReader(spark, data_dir).flat_fixes())
    )
