"""Train a classifier on staff reviews to detect days when someone else used a vehicle on the theft watchlist."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    create_map,
    exp,
    explode,
    isnotnull,
    lit,
    max_by,
    right,
    when,
)

from fleetgrid.functions.clock import utc_date, utc_hour
from fleetgrid.functions.geo import TILES_PER_DEGREE, cell_id, square, encode_square_id
from fleetgrid.functions.positions import is_moving, is_stationary
from fleetgrid.operators.fixes import flat_fixes, track_points
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

_IS_SUSPECT_SQL = "verdict IN ('misused', 'stolen')"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``verdict`` of the latest closed review for each ``device`` and ``fix_date``."""
    closed_reviews = reviews.filter(isnotnull("verdict")).groupBy(
        col("devicecode").alias("device"), "fix_date"
    )
    return closed_reviews.agg(max_by("verdict", "review_id").alias("verdict"))


def build_deviation_features(
    watched_points: DataFrame, history_points: DataFrame
) -> DataFrame:
    """Build the feature array ``signs``, which compares each ``device`` and ``fix_date`` with the device's history.

    Each trait (tiles, cells, stops and driving hours) yields five log-scaled features: the day's distinct value
    count, the fraction of previously unseen values, the number of points with unseen values, the mean relative
    historical frequency of the values, and the fraction of historical values seen on only one day.
    """
    history_counts = stage(
        _count_daily_traits(history_points)
        .groupBy("device", "trait", "value")
        .agg(count("*").alias("days"))
    )
    baseline_aggs = [
        avg(F.expr("int(days = 1)")).alias("variety"),
        F.max("days").alias("most_days"),
    ]
    baselines = stage(
        history_counts.frame.groupBy("device", "trait").agg(*baseline_aggs)
    )
    with_history = lookup_join(
        _count_daily_traits(watched_points),
        history_counts,
        ["device", "trait", "value"],
        "left",
    ).fillna(0, ["days"])
    metrics = [
        "count(*)",
        "avg(int(days = 0))",
        "sum(if(days = 0, count, 0))",
        "avg(days / most_days)",
        "max(variety)",
    ]
    feature_exprs = [
        f"{metric} FILTER (WHERE trait = '{trait}')"
        for trait in _trait_expressions()
        for metric in metrics
    ]
    per_day = lookup_join(with_history, baselines, ["device", "trait"], "left").groupBy(
        "device", "fix_date"
    )
    return per_day.agg(
        array(*[F.expr(f"log1p(zeroifnull({expr}))") for expr in feature_exprs]).alias(
            "signs"
        )
    )


def fit_predict_risk(
    features: DataFrame, verdicts: DataFrame, is_holdout: Column, min_risk: float = 0.3
) -> DataFrame:
    """Fit a logistic regression and return each day's ``verdict``, ``held_out`` flag and ``risk`` of misuse or theft.

    The risk is the predicted probability, or null unless the training set contains both classes. ``is_suspect`` is
    true at or above ``min_risk``, which defaults low because a missed theft costs more than a review.
    """
    is_training = F.expr("verdict IS NOT NULL AND NOT held_out")
    with_verdicts = features.join(
        verdicts.hint("merge"), ["device", "fix_date"], "left"
    ).withColumn("held_out", is_holdout)
    label = F.expr(f"int({_IS_SUSPECT_SQL})")
    staged = stage(with_verdicts, labels=collect_set(when(is_training, label)))
    risk = lit(None).cast("double")
    if len(staged.measures["labels"]) == 2:
        training_set = staged.frame.filter(is_training).withColumns(
            {"features": array_to_vector("signs"), "label": label}
        )
        model = LogisticRegression(regParam=0.001).fit(training_set)
        terms = [
            col("signs")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        ]
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    scored = staged.frame.select(
        "device", "fix_date", "verdict", "held_out", risk.alias("risk")
    )
    return scored.withColumn("is_suspect", col("risk") >= min_risk)


def flag_watched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day of the watched vehicles. Devices whose code ends in 0 or 5 are held out for validation."""
    tables = TableReader(spark, data_dir)
    features = build_deviation_features(
        track_points(flat_fixes(tables.read("watch_data"))),
        track_points(tables.flat_fixes()),
    )
    return fit_predict_risk(
        features,
        get_latest_verdicts(tables.read("day_reviews")),
        right("device", lit(1)).isin("0", "5"),
    )


def _trait_expressions() -> dict[str, Column]:
    return {
        "tile": encode_square_id(**square(TILES_PER_DEGREE)),
        "cell": cell_id(),
        "stop": when(is_stationary(), cell_id()),
        "hour": when(is_moving(), utc_hour("gps_time")),
    }


def _count_daily_traits(points: DataFrame) -> DataFrame:
    """Count the points per device, date, ``trait`` and ``value``."""
    trait_map = create_map(
        *[
            item
            for trait, value in _trait_expressions().items()
            for item in (lit(trait), value)
        ]
    )
    exploded = points.select(
        "device",
        utc_date("gps_time").alias("fix_date"),
        explode(trait_map).alias("trait", "value"),
    )
    return exploded.dropna().groupBy("device", "fix_date", "trait", "value").count()
