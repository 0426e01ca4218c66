"""Streaming ingestion jobs that flatten uploads, deduplicate resent fixes and reconcile the two collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from fleetgrid.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from fleetgrid.functions.positions import rejection_reason
from fleetgrid.operators.fixes import (
    FIX_DEDUP_KEYS,
    flat_fixes,
    nested_fixes,
    points,
    select_rejected_fixes,
    timed_points,
)
from fleetgrid.session import temporary_settings
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.loads import AppendTable, CompactedTable
from fleetgrid.sources.tables import TableReader
from fleetgrid.streaming.job import FINAL_LOAD_ID, WatermarkedStreamJob, StreamJob
from fleetgrid.streaming.replay import replay


class PointIngest(StreamJob):
    """Appends the valid points of incoming uploads to one table and rejected entries to a quarantine table."""

    def __init__(self, uploads: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        fixes_df = nested_fixes(uploads)
        self._points = points(fixes_df).select(
            "doc_id", "pos", "device", "lon", "lat", "gps_time"
        )
        self._rejects = select_rejected_fixes(fixes_df, rejection_reason())

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "points": self._appending_files("points", self._points),
            "quarantine": self._appending_files("quarantine", self._rejects),
        }

    def read(self) -> DataFrame:
        return self._read_files("points", self._points)

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined entries with their rejection reasons."""
        return self._read_files("quarantine", self._rejects)


class FixDeduplication(WatermarkedStreamJob):
    """Deduplicates on-time fixes, appending each once even if its device resends it."""

    # Tracking the state row count would cost an extra lookup for every fix on both insert and eviction.
    settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def __init__(self, documents: DataFrame, folder: Folder) -> None:
        super().__init__(timed_points(flat_fixes(documents)), folder)
        fixes_df = self.on_time.select(*FIX_DEDUP_KEYS, "doc_id", "event_time")
        self._distinct = fixes_df.dropDuplicates([*FIX_DEDUP_KEYS, "event_time"]).drop(
            "event_time"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return super().writers() | {
            "fixes": self._appending_files("fixes", self._distinct)
        }

    def read(self) -> DataFrame:
        return self._read_files("fixes", self._distinct)

    def catch_up(self) -> None:
        """Process all available input and checkpoint the state as a snapshot that the next run can load directly.

        Changelog checkpointing suits long-running jobs, but would make the next run replay earlier inserts and evictions.
        """
        snapshot_config = {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
        }
        with temporary_settings(self.folder.spark, snapshot_config):
            super().catch_up()


class CollectionMatch(StreamJob):
    """Joins each flat point to the matching points of uploads that arrive within ``max_hours`` of it.

    An unmatched flat point is appended with null nested columns once both feeds have advanced past that window.
    Points are buffered in a Parquet table, and each batch runs one join over its recent rows. This is much
    cheaper than a stream-stream join, which stores, looks up and evicts every point individually.
    """

    # Sorting is fastest with a high-cardinality first key, and device codes share a common prefix.
    _KEYS = ("gps_micros", "lon", "lat", "device")

    def __init__(
        self,
        documents: DataFrame,
        uploads: DataFrame,
        folder: Folder,
        max_hours: int = 24,
    ) -> None:
        super().__init__(folder)
        self._span = int(max_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)
        timed_df = timed_points(
            flat_fixes(documents).unionByName(nested_fixes(uploads))
        ).filter(isnotnull("received_at"))
        timed_df = timed_df.withColumns(
            {
                "gps_micros": unix_micros("gps_time"),
                "arrived": unix_micros("received_at"),
            }
        )
        self._points = timed_df.selectExpr(
            "source = 'flat' AS is_flat", "doc_id", "pos", *self._KEYS, "arrived"
        )
        self._arrivals = CompactedTable(
            folder / "arrivals", ", ".join(map(" ".join, self._points.dtypes))
        )
        schema = "flat_doc_id bigint, device string, nested_doc_id bigint, pos int"
        self._table = AppendTable(folder / "matches", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"matches": self._points.writeStream.foreachBatch(self._take)}

    def read(self) -> DataFrame:
        return self._table.read().drop("load")

    def _take(self, batch_df: DataFrame, load: int) -> None:
        self._arrivals.append(load, batch_df)
        previous_watermark, watermark = self._progress(load)
        self._match(
            load,
            previous_watermark,
            is_due=col("flat.arrived") < watermark - self._span,
        )
        self._arrivals.compact(
            lambda: self._arrivals.versions().filter(self._is_waiting(watermark))
        )

    def _flush(self) -> None:
        previous_watermark, _ = self._progress(FINAL_LOAD_ID)
        self._match(FINAL_LOAD_ID, previous_watermark, is_due=lit(True))

    def _match(self, load: int, previous_watermark: Column, is_due: Column) -> None:
        """Append the new matches of a load, plus the unmatched flat points that satisfy ``is_due``."""
        recent_df = self._arrivals.versions().withColumn("is_new", col("load") == load)
        recent_df = recent_df.filter(
            col("is_new") | self._is_waiting(previous_watermark)
        )
        flat_df = recent_df.filter("is_flat").alias("flat")
        nested_df = recent_df.filter("NOT is_flat").alias("nested")
        join_conditions = [
            *[col(f"flat.{key}") == col(f"nested.{key}") for key in self._KEYS],
            expr("abs(nested.arrived - flat.arrived)") <= self._span,
        ]
        should_emit = when(isnull("nested.arrived"), is_due).otherwise(
            expr("flat.is_new OR nested.is_new")
        )
        output_df = flat_df.join(
            nested_df.hint("merge"), join_conditions, "left"
        ).filter(should_emit)
        columns = (
            "flat.doc_id AS flat_doc_id",
            "flat.device",
            "nested.doc_id AS nested_doc_id",
            "nested.pos",
        )
        self._table.append(load, output_df.selectExpr(*columns))

    def _progress(self, load: int) -> list[Column]:
        """Return the watermarks before and after a load: the slower feed's latest arrival minus a second, or null."""
        max_arrivals = [
            F.max(when(col("load") < load, col("arrived"))).alias("before"),
            F.max("arrived").alias("now"),
        ]
        feeds_df = self._arrivals.versions().groupBy("is_flat").agg(*max_arrivals)
        watermark_exprs = [
            f"if(count({name}) = 2, min({name}) - {MICROS_PER_SECOND}, NULL)"
            for name in ("before", "now")
        ]
        return [
            lit(micros).cast("long")
            for micros in feeds_df.selectExpr(*watermark_exprs).first()
        ]

    def _is_waiting(self, watermark: Column) -> Column:
        """Return a filter for flat points whose match may still arrive, and nested points that could match them."""
        arrived = col("arrived")
        is_recent = (arrived >= watermark - self._span) | (
            ~col("is_flat") & (arrived >= watermark - 2 * self._span)
        )
        return isnull(watermark) | is_recent


def stream_point_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads through :class:`PointIngest` and return the point table."""
    return replay(
        PointIngest,
        [TableReader(spark, data_dir).read("location_data")],
        order="doc_id",
    )


def stream_dedupe_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`FixDeduplication` and return the distinct on-time fixes."""
    return replay(
        FixDeduplication,
        [TableReader(spark, data_dir).read("device_data")],
        order="received_at",
    )


def stream_match_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through :class:`CollectionMatch` to find flat fixes that are missing from the uploads."""
    tables = TableReader(spark, data_dir)
    return replay(
        CollectionMatch,
        [tables.read("device_data"), tables.read("location_data")],
        order="received_at",
    )
