"""Clusters vehicles by the hours of the day in which they drive."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, expr, lit, sqrt

from fleetgrid.functions.clock import utc_hour
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.fixes import track_points
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader

_HOURS = range(24)


def cluster_by_hourly_activity(
    points_df: DataFrame, segments: int, min_moving: int
) -> DataFrame:
    """Cluster devices with at least ``min_moving`` moving points by the distribution of those points over UTC hours.

    ``distance`` is the Euclidean distance from a device's hourly profile to the centroid of its ``segment``.
    """
    hourly_shares = array(
        *[expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS]
    )
    moving_df = points_df.filter(is_moving()).withColumn("hour", utc_hour("gps_time"))
    profiles = moving_df.groupBy("device").agg(
        count("*").alias("moving"), hourly_shares.alias("profile")
    )
    profiles = stage(profiles.filter(col("moving") >= min_moving))
    if profiles.rows:
        features_df = profiles.frame.withColumn("features", array_to_vector("profile"))
        clustered_df = (
            KMeans(k=segments, predictionCol="segment", maxIter=40, seed=0)
            .fit(features_df)
            .transform(features_df)
        )
    else:
        clustered_df = profiles.frame.withColumn("segment", lit(0))

    centroid = array(*[expr(f"avg(profile[{hour}])") for hour in _HOURS])
    centroids_df = clustered_df.groupBy("segment").agg(centroid.alias("mean"))
    distance = sqrt(
        expr(" + ".join(f"pow(profile[{hour}] - mean[{hour}], 2)" for hour in _HOURS))
    )
    with_centroids_df = clustered_df.join(broadcast(centroids_df), "segment")
    return with_centroids_df.select(
        "device", "moving", "segment", distance.alias("distance")
    )


def segment_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vehicles with at least twenty moving points into five segments."""
    return cluster_by_hourly_activity(
        track_points(TableReader(spark, data_dir).flat_fixes()),
        segments=5,
        min_moving=20,
    )
