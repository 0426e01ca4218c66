"""Data quality reports on fixes that are rejected, late, duplicated or missing from a collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import SECONDS_PER_HOUR, seconds_between, utc_date
from fleetgrid.functions.positions import (
    ZeroRule,
    rejection_reason,
    has_position,
    is_valid_device_code,
)
from fleetgrid.operators.boxes import bounding_box_aggregates
from fleetgrid.operators.fixes import (
    FIX_DEDUP_KEYS,
    points,
    select_rejected_fixes,
    timed_points,
)
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader


def compare_zero_rules(fixes: DataFrame) -> DataFrame:
    """Count the finite positions ``kept`` and ``dropped`` per device and zero rule.

    Each row also includes the bounding box of the kept positions.
    """
    rule_aggregates = [
        struct(
            lit(rule.value).alias("zero_rule"),
            count_if(rule.keeps()).alias("kept"),
            count_if(~rule.keeps()).alias("dropped"),
            *bounding_box_aggregates(where=rule.keeps()),
        )
        for rule in ZeroRule
    ]
    device_stats = (
        points(fixes, ZeroRule.KEEP)
        .groupBy("device")
        .agg(array(*rule_aggregates).alias("outcomes"))
    )
    return device_stats.select("device", inline("outcomes"))


def reconcile_fixes(fixes: DataFrame) -> DataFrame:
    """Count each device's distinct timestamped points in the flat collection only, the nested one only, or both."""
    is_flat = col("source") == "flat"
    grouped_points = timed_points(fixes).groupBy(*FIX_DEDUP_KEYS)
    source_flags = grouped_points.agg(
        bool_or(is_flat).alias("flat"), bool_or(~is_flat).alias("nested")
    )
    return source_flags.groupBy("device").agg(
        count_if(~col("nested")).alias("only_flat"),
        count_if(~col("flat")).alias("only_nested"),
        count_if(col("flat") & col("nested")).alias("in_both"),
    )


def compute_feed_quality(
    fixes: DataFrame, late_threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count invalid, late, future-dated and duplicate documents per UTC ingestion date.

    The ``resent`` count is the number of timestamped points minus the number of first occurrences, which
    avoids collecting all duplicates of a fix in one place.
    """
    fixes = fixes.withColumn("day", utc_date("received_at"))
    delay_seconds = seconds_between("gps_time", "received_at")
    is_timed_point = is_valid_device_code() & has_position() & isnotnull("gps_time")
    daily_counts = fixes.groupBy("day").agg(
        count("*").alias("docs"),
        count_distinct(when(is_valid_device_code(), col("device"))).alias("devices"),
        count_if(~is_valid_device_code()).alias("no_device"),
        count_if(~has_position()).alias("bad_position"),
        count_if(isnull("gps_time")).alias("no_clock"),
        count_if(delay_seconds > late_threshold_seconds).alias("late"),
        count_if(delay_seconds < 0).alias("ahead"),
        count_if(is_timed_point).alias("timed_points"),
    )
    first_occurrences = (
        fixes.filter(is_timed_point)
        .groupBy(*FIX_DEDUP_KEYS)
        .agg(min_by("day", "doc_id").alias("first_day"))
    )
    unique_counts = first_occurrences.groupBy("first_day").agg(
        count("*").alias("originals")
    )
    return daily_counts.join(
        unique_counts, col("day").eqNullSafe(col("first_day")), "left"
    ).select(
        coalesce(col("day").cast("string"), lit("unknown")).alias("received_day"),
        *["docs", "devices", "no_device", "bad_position", "no_clock", "late", "ahead"],
        (col("timed_points") - zeroifnull("originals")).alias("resent"),
    )


def quarantine_bad_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fixes rejected by the block count job to a quarantine table, with their document ID and reason."""
    quarantined = Store.scratch(spark, "quarantine").replace(
        select_rejected_fixes(
            TableReader(spark, data_dir).all_positions(), rejection_reason()
        )
    )
    return quarantined.drop("coordinates")


def zero_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per device how many positions each zero-coordinate rule drops, and the resulting bounding box."""
    return compare_zero_rules(TableReader(spark, data_dir).flat_fixes())


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the flat-to-nested migration by counting the fixes present in one or both collections."""
    return reconcile_fixes(TableReader(spark, data_dir).all_fixes())


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat documents with each data quality issue per ingestion date."""
    return compute_feed_quality(TableReader(spark, data_dir).flat_fixes())
