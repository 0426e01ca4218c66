"""Classifies what a vehicle is used for based on where and when it moves."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    right,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_weekend,
    period_index,
    utc_hour,
)
from fleetgrid.functions.geo import cell_id
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.fixes import track_points
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

_HOUR_BANDS = ((0, 4), (5, 6), (7, 8), (9, 11), (12, 15), (16, 18), (19, 21), (22, 23))


def get_latest_use_labels(owners_df: DataFrame) -> DataFrame:
    """Return each device's ``label``: the latest non-null ``vehicle_use`` among its bindings."""
    by_device = owners_df.filter(isnotnull("vehicle_use")).groupBy(
        col("devicecode").alias("device")
    )
    return by_device.agg(max_by("vehicle_use", "binding_id").alias("label"))


def build_driving_features(points_df: DataFrame) -> DataFrame:
    """Build each device's ``habits`` feature array (driving times, duration, speed and range) in one aggregation."""

    def when_moving(value: Column) -> Column:
        return when(is_moving(), value)

    def moving_share(condition: Column) -> Column:
        return avg(when_moving(condition.cast("int")))

    def approx_distinct(value: Column) -> Column:
        return approx_count_distinct(value, rsd=0.1)

    n_days = approx_distinct(period_index("gps_time", SECONDS_PER_DAY))
    n_hours, n_cells = (
        approx_distinct(when_moving(value))
        for value in (period_index("gps_time", SECONDS_PER_HOUR), cell_id())
    )
    speed = when_moving(col("speed_kmh"))
    features = [
        *[moving_share(col("hour").between(*band)) for band in _HOUR_BANDS],
        moving_share(is_weekend("gps_time")),
        avg(is_moving().cast("int")),
        avg(speed),
        F.max(speed),
        try_divide(n_hours, n_days),
        try_divide(n_cells, n_hours),
        n_cells,
        stddev_pop("lon") + stddev_pop("lat"),
    ]
    by_device = points_df.withColumn("hour", utc_hour("gps_time")).groupBy("device")
    return by_device.agg(
        array(*[zeroifnull(feature.cast("double")) for feature in features]).alias(
            "habits"
        )
    )


def fit_predict_vehicle_use(
    points_df: DataFrame, owners_df: DataFrame, is_holdout: Column
) -> DataFrame:
    """Train a random forest on the labelled devices outside the holdout set, and predict all other devices."""
    is_training = isnotnull("label") & ~is_holdout
    labelled_df = build_driving_features(points_df).join(
        get_latest_use_labels(owners_df), "device", "left"
    )
    devices = stage(labelled_df, training=count_if(is_training))
    features_df = devices.frame.withColumn("features", array_to_vector("habits"))
    training_df = features_df.filter(is_training)
    inference_df = features_df.filter(~is_training)
    if not devices.measures["training"]:
        return inference_df.select(
            "device", "label", lit(None).cast("string").alias("predicted")
        )

    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(training_df)
    # Declare at least three classes: a binary model's summary references the session, which Spark 4.1 cannot serialise.
    class_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(indexer.labels), 3)}
    }
    indexed_df = indexer.transform(training_df).withMetadata("class", class_metadata)
    model = RandomForestClassifier(
        labelCol="class", numTrees=50, maxDepth=7, seed=0
    ).fit(indexed_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(inference_df)).select(
        "device", "label", "predicted"
    )


def classify_vehicle_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing vehicle uses. Devices whose code ends in 0 or 5 are also predicted, as a validation holdout."""
    tables = TableReader(spark, data_dir)
    is_holdout = right("device", lit(1)).isin("0", "5")
    return fit_predict_vehicle_use(
        track_points(tables.flat_fixes()), tables.read("device_owners"), is_holdout
    )
