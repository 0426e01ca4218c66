"""Forecasts how many vehicles will report from each map tile in each hour.

A *slot* is an hour of the day on either a weekday or a weekend. The forecast is the tile's mean load, plus
the fleet-wide seasonal effect for that slot, plus the tile's own deviation from that effect. The weights
of the two effects are fitted by least squares on leave-one-out estimates for the training hours.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import (
    SECONDS_PER_HOUR,
    is_weekend,
    period_index,
    period_start,
    utc_hour,
)
from fleetgrid.functions.geo import TILES_PER_DEGREE, square
from fleetgrid.models.periods import TRAINING_END, TRAINING_START
from fleetgrid.operators.fixes import track_points
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

# Pseudo-counts, in hours, that shrink each effect towards zero; a single tile is far noisier than the fleet.
_SHRINKAGE_HOURS = {"fleet_effect": 0.25, "own_effect": 6.0}


def forecast_loads(
    points_df: DataFrame,
    training_start: datetime,
    training_end: datetime,
    hours_ahead: int,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` distinct device counts per forecast hour for each tile with training data."""
    start_hour, end_hour = (
        int(ts.timestamp()) // SECONDS_PER_HOUR for ts in (training_start, training_end)
    )
    hourly = _with_seasonal_effects(
        _aggregate_hourly_loads(points_df, start_hour, end_hour, end_hour + hours_ahead)
    )
    effects = list(_SHRINKAGE_HOURS)
    cross_products = [
        [expr(f"sum(if(is_training, {a} * {b}, 0))") for b in (*effects, "excess")]
        for a in effects
    ]
    hourly = stage(
        hourly,
        **{
            f"sum{i}{j}": total
            for i, row in enumerate(cross_products)
            for j, total in enumerate(row)
        },
    )

    normal_equations = np.array(
        [total or 0.0 for total in hourly.measures.values()]
    ).reshape(len(effects), -1)
    weights = (
        np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1], rcond=None)[
            0
        ]
        .clip(0, 1.5)
        .round(6)
    )
    forecast = col("level") + sum(
        float(weight) * col(effect) for weight, effect in zip(weights, effects)
    )
    test_df = hourly.frame.filter("NOT is_training")
    return test_df.select(
        "x", "y", "hour_start", "actual", greatest(forecast, lit(0.0)).alias("forecast")
    )


def forecast_tile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tile's hourly vehicle count for the four days after the training period."""
    points_df = track_points(TableReader(spark, data_dir).flat_fixes())
    return forecast_loads(points_df, TRAINING_START, TRAINING_END, hours_ahead=96)


def _aggregate_hourly_loads(
    points_df: DataFrame, start_hour: int, end_hour: int, horizon_hour: int
) -> DataFrame:
    """Return zero-filled hourly loads for each tile with training data; ``rhythm`` is fleet load over its mean."""
    tiled_df = points_df.withColumns(
        {**square(TILES_PER_DEGREE), "hour": period_index("gps_time", SECONDS_PER_HOUR)}
    )
    is_training = col("hour") < end_hour
    by_tile_hour = tiled_df.filter(
        col("hour").between(start_hour, horizon_hour - 1)
    ).groupBy("x", "y", "hour")
    counts_df = by_tile_hour.agg(count_distinct("device").alias("actual"))
    loads = stage(counts_df, total=F.sum(when(is_training, col("actual"))))
    training_df = loads.frame.filter(is_training)
    fleet_hourly_df = training_df.groupBy("hour").agg(F.sum("actual").alias("fleet"))
    return (
        training_df.select("x", "y")
        .distinct()
        .withColumn(
            "hour",
            explode(sequence(lit(start_hour).cast("long"), lit(horizon_hour - 1))),
        )
        .join(loads.frame, ["x", "y", "hour"], "left")
        .join(broadcast(fleet_hourly_df), "hour", "left")
        .select(
            "x",
            "y",
            period_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start"),
            is_training.alias("is_training"),
            zeroifnull("actual").alias("actual"),
            (
                zeroifnull("fleet")
                * (end_hour - start_hour)
                / lit(loads.measures["total"])
            ).alias("rhythm"),
        )
    )


def _with_seasonal_effects(hourly_df: DataFrame) -> DataFrame:
    """Add the tile's mean ``level``, each hour's ``excess`` over it, and the leave-one-out effects for its slot."""
    tile_window = Window.partitionBy("x", "y")
    ordered_window = Window.partitionBy("x", "y", "slot").orderBy("hour_start")
    slot_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def when_training(value: Column) -> Column:
        return when(col("is_training"), value)

    def sum_other_hours(value: Column) -> Column:
        return zeroifnull(F.sum(when_training(value)).over(slot_window)) - zeroifnull(
            when_training(value)
        )

    level = col("level")
    actual = col("actual")
    expected = col("level") * col("rhythm")
    observed = {"fleet_effect": expected - level, "own_effect": actual - expected}
    n_other_hours = sum_other_hours(lit(1))
    effects = {
        name: sum_other_hours(observed[name]) / (n_other_hours + shrinkage)
        for name, shrinkage in _SHRINKAGE_HOURS.items()
    }
    return (
        hourly_df.withColumn("level", avg(when_training(actual)).over(tile_window))
        .withColumn("slot", struct(is_weekend("hour_start"), utc_hour("hour_start")))
        .withColumns({"excess": actual - level, **effects})
    )
