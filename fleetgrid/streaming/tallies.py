"""Streaming aggregation jobs: block counts, the heat map, latest positions and sessions."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    session_window,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetgrid.functions.clock import SECONDS_PER_HOUR, period_index, period_start
from fleetgrid.functions.geo import TILES_PER_DEGREE, square
from fleetgrid.operators.blocks import BLOCK_SCHEMA, Grids
from fleetgrid.operators.boxes import bounding_box_aggregates
from fleetgrid.operators.fixes import (
    flat_fixes,
    nested_positions,
    points,
    timed_points,
    track_points,
)
from fleetgrid.operators.nearest import latest_positions
from fleetgrid.plans.block_counts import TOWN_STEPS
from fleetgrid.session import get_shuffle_partitions, temporary_settings
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.loads import AppendTable, CompactedTable, UpsertTable
from fleetgrid.sources.tables import TableReader
from fleetgrid.streaming.job import (
    MAX_LATENESS_SECONDS,
    WatermarkedStreamJob,
    StreamJob,
    create_append_writer,
    await_all,
    unshift_event_time,
    create_upsert_writer,
)
from fleetgrid.streaming.replay import replay

# Timestamp of the end-of-stream sentinel, thousands of years after the year 9999.
_END_OF_TIME_SECONDS = 10**12
_END_MARK_SCHEMA = "gps_time timestamp, received_at timestamp"

_QUARTERS_PER_WINDOW = 4
_QUARTER_SECONDS = SECONDS_PER_HOUR // _QUARTERS_PER_WINDOW


class LiveBlockCounts(StreamJob):
    """Counts the points of incoming uploads per block of ``grids``, which must not change across restarts."""

    def __init__(self, uploads: DataFrame, folder: Folder, grids: Grids) -> None:
        super().__init__(folder)
        self._counts = grids.occupied(points(nested_positions(uploads)))
        self._table = UpsertTable(folder / "blocks", BLOCK_SCHEMA, ["device", "i", "j"])

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"blocks": create_upsert_writer(self._counts, self._table)}

    def read(self) -> DataFrame:
        return self._table.read()


class LatestPositions(StreamJob):
    """Maintains each device's latest point. Points timestamped after their arrival are ignored as clock errors."""

    def __init__(self, documents: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self._latest = latest_positions(
            track_points(flat_fixes(documents)).filter("gps_time <= received_at")
        )
        schema = (
            "device string, doc_id bigint, gps_time timestamp, lon double, lat double"
        )
        self._table = UpsertTable(folder / "positions", schema, ["device"])

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"positions": create_upsert_writer(self._latest, self._table)}

    def read(self) -> DataFrame:
        return self._table.read()


class WindowHeatmap(WatermarkedStreamJob):
    """Maintains point and exact distinct device counts per map tile, in one-hour windows sliding every 15 minutes.

    Each batch is pre-aggregated into *visits*: point counts per device, tile and quarter hour. Both metrics are
    then recomputed for the affected windows from a table of recent visits. This is much cheaper than a
    streaming ``distinct``, which shuffles and looks up every point once for each of its windows.
    """

    _VISIT = ("quarter", "x", "y", "device")

    def __init__(self, documents: DataFrame, folder: Folder) -> None:
        super().__init__(track_points(flat_fixes(documents)), folder)
        quarter = period_index("event_time", _QUARTER_SECONDS)
        self._points = self.on_time.withColumns(
            square(TILES_PER_DEGREE) | {"quarter": quarter}
        ).select(*self._VISIT)
        self._visits = CompactedTable(
            folder / "visits",
            "quarter bigint, x bigint, y bigint, device string, ct bigint",
        )
        schema = "window_start timestamp, x bigint, y bigint, ct bigint, devices bigint"
        self._table = UpsertTable(
            folder / "windows", schema, ["window_start", "x", "y"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return super().writers() | {
            "windows": create_upsert_writer(
                self._points, self._table, self._changed_windows
            )
        }

    def read(self) -> DataFrame:
        return self._table.read()

    def _changed_windows(self, batch_df: DataFrame, load: int) -> DataFrame:
        """Store the visits of a batch and return updated counts for the windows and tiles they affect."""
        # Scale the task count with the input partitions, so a larger batch gets more tasks rather than larger ones.
        num_partitions = max(batch_df.rdd.getNumPartitions(), 1)
        first_quarter = self._store_visits(batch_df, load, num_partitions)
        min_window_start = greatest(
            first_quarter - (_QUARTERS_PER_WINDOW - 1), self._kept_from()
        )
        visits_df = self._visits.versions().filter(col("quarter") >= min_window_start)
        windows_df = _window_counts(
            visits_df,
            tasks=max(num_partitions, get_shuffle_partitions(batch_df.sparkSession)),
        )
        changed_df = windows_df.filter(
            (col("start") >= min_window_start) & (col("load") == load)
        )
        window_start = unshift_event_time(period_start(col("start"), _QUARTER_SECONDS))
        return changed_df.select(
            window_start.alias("window_start"), "x", "y", "ct", "devices"
        )

    def _store_visits(self, batch_df: DataFrame, load: int, tasks: int) -> Column:
        """Append the visits of a batch, unless already written before a restart, and return their earliest quarter."""
        min_quarter = F.min("quarter").alias("earliest")
        if self._visits.has(load):
            return lit(batch_df.select(min_quarter).first()[0]).cast("long")
        self._visits.compact(self._open_visits)
        observation = Observation()
        visits_df = (
            batch_df.groupBy(*self._VISIT)
            .agg(count("*").alias("ct"))
            .observe(observation, min_quarter)
        )
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(batch_df.sparkSession, shuffle_config):
            # Sort by quarter so that later batches can skip the Parquet pages they do not need.
            self._visits.append(load, visits_df.sortWithinPartitions("quarter"))
        return lit(observation.get["earliest"]).cast("long")

    def _open_visits(self) -> DataFrame:
        """Finalize the windows that can no longer receive on-time points, and return the visits of the open ones."""
        visits_df = self._visits.versions()
        retention_quarters = (
            MAX_LATENESS_SECONDS // _QUARTER_SECONDS + _QUARTERS_PER_WINDOW
        )
        self.folder.write_note(
            "kept_from",
            json.dumps(
                visits_df.select(F.max("quarter") - retention_quarters).first()[0]
            ),
        )
        retained_df = visits_df.filter(col("quarter") >= self._kept_from())
        return retained_df.groupBy(*self._VISIT).agg(
            F.sum("ct").alias("ct"), F.max("load").alias("load")
        )

    def _kept_from(self) -> Column:
        """Return the quarter before which visits have been evicted, or null. Windows that start before it are final."""
        cutoff_json = self.folder.read_note("kept_from")
        return lit(None if cutoff_json is None else json.loads(cutoff_json)).cast(
            "long"
        )


class ReportingSessions(WatermarkedStreamJob):
    """Sessionizes each device's points, appending a session once no on-time point can extend or merge it."""

    # Merge sessions within each partition first, so a hot device shuffles sessions rather than individual points.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, documents: DataFrame, folder: Folder, max_gap_seconds: int = 900
    ) -> None:
        self._end_marks = folder / "end"
        self._end_marks.create()
        sentinel_df = folder.spark.readStream.schema(_END_MARK_SCHEMA).parquet(
            self._end_marks.path
        )
        super().__init__(
            timed_points(flat_fixes(documents)).unionByName(
                sentinel_df, allowMissingColumns=True
            ),
            folder,
        )
        session_groups = self.on_time.groupBy(
            "device", session_window("event_time", f"{max_gap_seconds} seconds")
        )
        self._sessions = session_groups.agg(
            F.min("gps_time").alias("started_at"),
            F.max("gps_time").alias("ended_at"),
            count("*").alias("points"),
            *bounding_box_aggregates(),
        ).drop("session_window")
        self._table = AppendTable(
            folder / "sessions", ", ".join(map(" ".join, self._sessions.dtypes))
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return super().writers() | {
            "sessions": create_append_writer(self._sessions, self._table)
        }

    def read(self) -> DataFrame:
        return self._table.read().drop("load")

    def _flush(self) -> None:
        """Inject a far-future sentinel point so that the watermark closes every session except the sentinel's own."""
        spark = self.folder.spark
        sentinel_time = timestamp_seconds(lit(_END_OF_TIME_SECONDS))
        sentinel_df = spark.range(1, numPartitions=1).select(
            sentinel_time.alias("gps_time"), sentinel_time.alias("received_at")
        )
        sentinel_df.write.parquet(self._end_marks.path, mode="append")
        with temporary_settings(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        ):
            await_all(
                [
                    self._start(
                        "sessions",
                        self.writers()["sessions"].trigger(availableNow=True),
                    )
                ]
            )


def stream_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads through :class:`LiveBlockCounts`, using grids precomputed from the flat collection."""
    tables = TableReader(spark, data_dir)
    grids = Grids.around(points(tables.flat_fixes()), TOWN_STEPS)
    return replay(
        partial(LiveBlockCounts, grids=grids),
        [tables.read("location_data")],
        order="doc_id",
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`LatestPositions` and return each vehicle's last known position."""
    return replay(
        LatestPositions,
        [TableReader(spark, data_dir).read("device_data")],
        order="doc_id",
    )


def stream_window_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`WindowHeatmap` and return the counts of all windows."""
    return replay(
        WindowHeatmap,
        [TableReader(spark, data_dir).read("device_data")],
        order="received_at",
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`ReportingSessions` and return all sessions with their bounding boxes."""
    return replay(
        ReportingSessions,
        [TableReader(spark, data_dir).read("device_data")],
        order="received_at",
    )


def _window_counts(visits_df: DataFrame, tasks: int) -> DataFrame:
    """Return ``ct``, ``devices`` and the latest ``load`` per tile and window, keyed by its ``start`` quarter.

    A device is counted only on its first visit to a tile in a window, which avoids keeping a device set per tile.
    """
    partition_keys = ("x", "y", "device")
    previous_quarter = lag("quarter").over(
        Window.partitionBy(*partition_keys).orderBy("quarter")
    )
    window_starts = array(
        *[col("quarter") - offset for offset in range(_QUARTERS_PER_WINDOW)]
    )
    is_first_visit = isnull("before") | (col("before") < col("start"))
    return (
        visits_df.repartition(tasks, *partition_keys)
        .withColumn("before", previous_quarter)
        .withColumn("start", explode(window_starts))
        .groupBy("start", "x", "y")
        .agg(
            F.sum("ct").alias("ct"),
            count_if(is_first_visit).alias("devices"),
            F.max("load").alias("load"),
        )
    )
