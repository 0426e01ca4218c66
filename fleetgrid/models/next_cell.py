"""Predicts the map cell that a vehicle will report from next."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, row_number

from fleetgrid.functions.geo import CELLS_PER_DEGREE, decode_square_id
from fleetgrid.models.periods import TRAINING_END
from fleetgrid.operators.fixes import track_points
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.skew import lookup_join
from fleetgrid.operators.tracks import visits
from fleetgrid.sources.scratch import StagedTable, stage
from fleetgrid.sources.tables import TableReader

# Context features available on entering a cell, from most to least specific, mapped to their vote weights.
_CONTEXT_WEIGHTS = {
    "device, previous_cell, cell": 8.0,
    "previous_cell, cell": 4.0,
    f"cell - previous_cell, pmod(floor(lon * {3 * CELLS_PER_DEGREE}), 3), pmod(floor(lat * {3 * CELLS_PER_DEGREE}), 3)": 2.0,
}
_MAX_TRANSITIONS_PER_CONTEXT = 3


def fit_transition_model(transitions_df: DataFrame) -> StagedTable:
    """Return the most frequent steps (cell id deltas) for each context, each with a weighted ``vote``.

    A vote is the step's relative frequency in its context, smoothed to downweight rarely seen contexts.
    """
    counts_df = (
        _explode_contexts(transitions_df)
        .groupBy("context", "weight", expr("next_cell - cell AS step"))
        .count()
    )
    # Each window partition has one row per distinct step, so its size is bounded by the size of the map.
    rank_window = Window.partitionBy("context").orderBy(desc("count"), "step")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = counts_df.withColumns(
        {
            "place": row_number().over(rank_window),
            "total": F.sum("count").over(total_window),
        }
    )
    top_steps_df = ranked_df.filter(col("place") <= _MAX_TRANSITIONS_PER_CONTEXT)
    return stage(
        top_steps_df.selectExpr(
            "context", "step", "weight * count / (total + 1.5D) AS vote"
        )
    )


def predict_transitions(transitions_df: DataFrame, model: StagedTable) -> DataFrame:
    """Add the ``predicted_cell`` with the highest total vote, falling back to the previous, then the current cell."""
    votes_df = lookup_join(
        _explode_contexts(transitions_df).select("doc_id", "context"),
        model,
        ["context"],
    )
    totals_df = (
        votes_df.repartition("doc_id")
        .groupBy("doc_id", "step")
        .agg(expr("sum(floor(vote * 1e9)) AS votes"))
    )
    best_step_df = top_per_group(totals_df, ["doc_id"], [desc("votes"), "step"], 1)
    prediction_expr = "coalesce(cell + step, previous_cell, cell) AS predicted_cell"
    return transitions_df.join(best_step_df, "doc_id", "left").selectExpr(
        *transitions_df.columns, prediction_expr
    )


def fit_predict_next_cells(points_df: DataFrame, training_end: datetime) -> DataFrame:
    """Train on the transitions before ``training_end`` and predict the next cell for each later visit."""
    visits_df = visits(points_df, "lon", "lat").filter("before IS NOT NULL")
    transitions_df = visits_df.selectExpr(
        "device", "before.*", "cell AS next_cell", "gps_time AS next_time"
    )
    model = fit_transition_model(
        transitions_df.filter(col("next_time") < lit(training_end))
    )
    predictions_df = predict_transitions(
        transitions_df.filter(col("gps_time") >= lit(training_end)), model
    )
    cell_cols = [
        *decode_square_id("cell"),
        *decode_square_id("next_cell", "next_"),
        *decode_square_id("predicted_cell", "pred_"),
    ]
    return predictions_df.select("doc_id", "device", *cell_cols)


def predict_next_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next cell for each cell visit after the training period."""
    return fit_predict_next_cells(
        track_points(TableReader(spark, data_dir).flat_fixes()), TRAINING_END
    )


def _explode_contexts(transitions_df: DataFrame) -> DataFrame:
    contexts = [
        expr(f"struct(xxhash64({index}, {features}) AS context, {weight}D AS weight)")
        for index, (features, weight) in enumerate(_CONTEXT_WEIGHTS.items())
    ]
    return transitions_df.select("*", inline(array(*contexts)))
