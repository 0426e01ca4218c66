"""Streaming jobs that emit events based on the order of a device's points.

Spark's per-key state would route all points of a hot device through a single Python task. These jobs
keep their state in tables instead and run the skew-aware window operators on each micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetgrid.functions.clock import MICROS_PER_SECOND
from fleetgrid.operators.boxes import BOX_SCHEMA, CORNERS, box_growth
from fleetgrid.operators.fixes import flat_fixes, points, track_points
from fleetgrid.operators.nearest import latest_positions
from fleetgrid.operators.ranking import top_per_group
from fleetgrid.operators.rectangles import RectangleIndex, build_site_index
from fleetgrid.operators.tracks import crossings
from fleetgrid.session import run_concurrently
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.loads import AppendTable, UpsertTable
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader
from fleetgrid.streaming.job import (
    FINAL_LOAD_ID,
    MAX_LATENESS_SECONDS,
    WatermarkedStreamJob,
    StreamJob,
)
from fleetgrid.streaming.replay import replay


class BoxGrowth(StreamJob):
    """Appends an event for each point that expands its device's bounding box. Expects input in ``doc_id`` order."""

    def __init__(self, documents: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self._points = points(flat_fixes(documents)).select(
            "doc_id", "device", "lon", "lat"
        )
        self._events = AppendTable(folder / "events", f"doc_id bigint, {BOX_SCHEMA}")
        self._boxes = UpsertTable(folder / "boxes", BOX_SCHEMA, ["device"])

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"events": self._points.writeStream.foreachBatch(self._process)}

    def read(self) -> DataFrame:
        return self._events.read().drop("load")

    def _process(self, batch_df: DataFrame, number: int) -> None:
        if not self._events.has(number):
            staged_boxes = stage(
                self._boxes.read(only=batch_df.select("device").distinct())
            )
            self._events.append(number, box_growth(batch_df, staged_boxes))
            staged_boxes.discard()
        latest_events_df = top_per_group(
            self._events.read([number]), ["device"], [desc("doc_id")], 1
        )
        self._boxes.upsert(number, latest_events_df.select("device", *CORNERS))


class ZoneCrossings(WatermarkedStreamJob):
    """Appends an event whenever a device enters or leaves one of the ``sites``.

    A point is buffered until no earlier one can still arrive on time, so events are never retracted.
    Each batch carries over the buffered points, plus the last crossing point of each device that is inside a site.
    This state alternates between two tables: a batch reads one and writes the other, so it is safe to retry.
    """

    _CARRY_SCHEMA = "doc_id bigint, device string, gps_time timestamp, lon double, lat double, received_at timestamp"

    def __init__(
        self, documents: DataFrame, folder: Folder, sites: RectangleIndex
    ) -> None:
        super().__init__(track_points(flat_fixes(documents)), folder)
        self._sites = sites
        schema = "doc_id bigint, zone_id bigint, device string, gps_time timestamp, crossing string"
        self._events = AppendTable(folder / "crossings", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        on_time_df = self.on_time.select(
            "doc_id", "device", "gps_time", "lon", "lat", "received_at"
        )
        return super().writers() | {
            "crossings": on_time_df.writeStream.foreachBatch(self._process)
        }

    def read(self) -> DataFrame:
        return self._events.read().drop("load")

    def _flush(self) -> None:
        batch_ids = [load for load in self._events.loads() if load != FINAL_LOAD_ID]
        if batch_ids:
            buffered_df = self._carry(batch_ids[-1]).read(
                self.folder.spark, self._CARRY_SCHEMA
            )
            self._append(FINAL_LOAD_ID, self._judge(buffered_df))

    def _process(self, batch_df: DataFrame, number: int) -> None:
        spark = batch_df.sparkSession
        if number > 0:
            batch_df = batch_df.unionByName(
                self._carry(number - 1).read(spark, self._CARRY_SCHEMA)
            )
        # Store the time as an integer so that the scan for the latest points can skip Parquet pages.
        micros_df = batch_df.withColumn("gps_micros", unix_micros("gps_time")).drop(
            "gps_time"
        )
        staged_points = stage(micros_df, clock=F.max(unix_micros("received_at")))
        points_df = staged_points.frame.withColumn(
            "gps_time", timestamp_micros("gps_micros")
        )
        watermark = (
            lit(staged_points.measures["clock"]).cast("long")
            - MAX_LATENESS_SECONDS * MICROS_PER_SECOND
        )
        is_final = isnull("received_at") | (col("gps_micros") < watermark)
        staged_events = stage(
            self._judge(points_df.filter(is_final).select(*batch_df.columns))
        )
        # A device is still inside the sites that contain its last crossing point. A carried-over crossing point
        # starts its track, so it is detected as a crossing again.
        latest_df = latest_positions(staged_events.frame)
        in_site_df = (
            self._sites.containing(latest_df).select(*latest_df.columns).distinct()
        )
        state_df = (
            points_df.filter(~is_final)
            .select(*batch_df.columns)
            .unionByName(in_site_df, allowMissingColumns=True)
        )
        run_concurrently(
            spark,
            lambda: self._append(number, staged_events.frame),
            lambda: self._carry(number).replace(state_df),
        )
        staged_events.discard()
        staged_points.discard()

    def _judge(self, finalized_df: DataFrame) -> DataFrame:
        """Return one row per finalized point and site that it enters or leaves."""
        return crossings(finalized_df, self._sites).select(
            *finalized_df.columns, "zone_id", "crossing"
        )

    def _append(self, load: int, found: DataFrame) -> None:
        """Append the new crossings, skipping points without ``received_at``, which an earlier batch processed."""
        new_events_df = found.filter(isnotnull("received_at"))
        self._events.append(
            load,
            new_events_df.select("doc_id", "zone_id", "device", "gps_time", "crossing"),
        )

    def _carry(self, number: int) -> Store:
        return Store.parquet(f"{self.folder.path}/carry/{('even', 'odd')[number % 2]}")


def stream_box_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`BoxGrowth` and return its events."""
    return replay(
        BoxGrowth, [TableReader(spark, data_dir).read("device_data")], order="doc_id"
    )


def stream_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed through :class:`ZoneCrossings` and return all site entry and exit events."""
    tables = TableReader(spark, data_dir)
    job_factory = partial(
        ZoneCrossings, sites=build_site_index(tables.read("map_zones"))
    )
    return replay(job_factory, [tables.read("device_data")], order="received_at")
