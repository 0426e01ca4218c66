"""Tables maintained by incremental loads.

Loads are numbered and applied in ascending order. Applying a load is idempotent, even when retrying
after a partial failure.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgrid.functions.clock import utc_date
from fleetgrid.functions.geo import CELLS_PER_DEGREE, square
from fleetgrid.functions.grid import Steps
from fleetgrid.operators.blocks import BLOCK_COLUMNS, BLOCK_SCHEMA, Grids
from fleetgrid.operators.boxes import BOX_SCHEMA, CORNERS, compute_bounding_boxes
from fleetgrid.operators.fixes import points, track_points
from fleetgrid.operators.skew import lookup_join
from fleetgrid.plans.block_counts import TOWN_STEPS
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.loads import AppendTable, CompactedTable, UpsertTable
from fleetgrid.sources.scratch import ScratchFolder, stage
from fleetgrid.sources.tables import TableReader

LOAD_CUTOFFS = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 3, 16, tzinfo=UTC))

# Stored points and blocks are hash-partitioned by device into this many buckets.
DEVICE_BUCKETS = 16


class DeviceBoxes:
    """Each device's cumulative bounding box and point count across all applied loads."""

    def __init__(self, folder: Folder) -> None:
        self.table = UpsertTable(
            folder,
            f"{BOX_SCHEMA}, points bigint, last_load int, change_kind string",
            ["device"],
        )

    def merge(self, load_id: int, new_points_df: DataFrame) -> None:
        """Upsert the load's devices, expanding existing boxes without reading earlier points."""
        self.table.upsert(load_id, self.changes(load_id, new_points_df))

    def changes(self, load_id: int, new_points_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a load, each marked 'added', 'regridded' (the box grew) or 'updated'."""
        existing_df = self.table.read().select(
            "device", struct(*CORNERS, "points").alias("old")
        )
        merged_bounds = {
            name: (least if name.startswith("lo") else greatest)(name, f"old.{name}")
            for name in CORNERS
        }
        is_same_box = struct(*CORNERS) == col("old").dropFields("points")
        change_kind = (
            when(isnull("old"), "added")
            .when(is_same_box, "updated")
            .otherwise("regridded")
        )
        return (
            compute_bounding_boxes(new_points_df)
            .join(existing_df, "device", "left")
            .withColumns(merged_bounds)
            .select(
                "device",
                *CORNERS,
                (col("points") + zeroifnull("old.points")).alias("points"),
                lit(load_id).alias("last_load"),
                change_kind.alias("change_kind"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current boxes, each with the ID of the last load that contained points for the device."""
        return self.table.read().drop("change_kind")


class BlockCounts:
    """Point counts for the non-empty blocks of each device's grid, rewritten only for the devices in a load.

    If a device's box is unchanged, the new points are added to the stored counts. If it grew, all its
    grid edges may move, so the counts are recomputed from the stored points. A device's current blocks
    are those written by its last load, which excludes blocks of superseded grids. Committing the boxes,
    the last step of a load, switches all its devices over atomically. Reads of historical data are
    pruned to the buckets that contain the load's devices.
    """

    def __init__(
        self,
        folder: Folder,
        steps: Steps,
        num_buckets: int = DEVICE_BUCKETS,
        snapshot_every: int = 16,
    ) -> None:
        self._steps, self._buckets = steps, num_buckets
        self._points = AppendTable(
            folder / "points",
            "device string, lon double, lat double, bucket int",
            ["bucket"],
        )
        self._blocks = CompactedTable(
            folder / f"blocks-{float(steps.lon)}-{float(steps.lat)}-{num_buckets}",
            f"{BLOCK_SCHEMA}, bucket int",
            partition_by=["bucket"],
            snapshot_every=snapshot_every,
        )
        self._boxes = DeviceBoxes(folder / "boxes")
        if (
            self._boxes.table.last_load() is not None
            and not self._blocks.folder.exists()
        ):
            raise ValueError(
                f"the counts in {folder.path} were made with other steps than {steps}, or other buckets"
            )

    def refresh(self, load_id: int, new_points_df: DataFrame) -> None:
        """Update the counts with a new load of points."""
        if self._boxes.table.has(load_id):
            return
        self._points.append(
            load_id, self._bucketed(new_points_df.select("device", "lon", "lat"))
        )
        points_df = self._points.read([load_id])
        change_kinds = "regridded", "updated"
        affected_buckets = {
            kind: collect_set(when(col("change_kind") == kind, self._bucket()))
            for kind in change_kinds
        }
        staged_changes = stage(
            self._boxes.changes(load_id, points_df), **affected_buckets
        )

        def filter_by_change_kind(df: DataFrame, kind: str) -> DataFrame:
            matched_df = lookup_join(
                df.filter(col("bucket").isin(*staged_changes.measures[kind])),
                staged_changes,
                ["device"],
            )
            return matched_df.filter(col("change_kind") == kind).select(*df.columns)

        if staged_changes.measures["regridded"]:
            points_df = points_df.unionByName(
                filter_by_change_kind(
                    self._points.read(self._boxes.table.loads()), "regridded"
                )
            )
        blocks_df = Grids.over(
            staged_changes.frame.select("device", *CORNERS), self._steps
        ).occupied(points_df)
        if staged_changes.measures["updated"]:
            existing_df = filter_by_change_kind(
                self._valid_blocks().select(*BLOCK_COLUMNS, "bucket"), "updated"
            )
            combined_df = blocks_df.unionByName(existing_df.drop("bucket"))
            blocks_df = combined_df.groupBy("device", "i", "j", "b_lon", "b_lat").agg(
                F.sum("ct").alias("ct")
            )
        self._blocks.append(load_id, self._bucketed(blocks_df))
        self._boxes.table.upsert(load_id, staged_changes.frame)
        self._blocks.compact(
            lambda: self._bucketed(self._valid_blocks().drop("change_kind"))
        )

    def read(self) -> DataFrame:
        """Return the current blocks with their device's ``change_kind`` in the latest load ('kept' if unaffected)."""
        change_kind = when(
            col("load") == self._boxes.table.last_load(), col("change_kind")
        ).otherwise("kept")
        return self._valid_blocks().select(
            *BLOCK_COLUMNS, change_kind.alias("change_kind")
        )

    def _valid_blocks(self) -> DataFrame:
        current_versions = stage(
            self._boxes.table.read().selectExpr(
                "device", "last_load AS load", "change_kind"
            )
        )
        return lookup_join(
            self._blocks.versions(), current_versions, ["device", "load"]
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("device"), lit(self._buckets)).cast("int")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")


class DailyCounts:
    """Point counts per day, device and map cell, in a plain Parquet table partitioned by ``fix_date``.

    Per-load counts are stored alongside the table. The date partitions affected by a load are rebuilt
    from them rather than incremented, so the overwrite is idempotent.
    """

    _SCHEMA = (
        "device string, x bigint, y bigint, ct bigint, late_ct bigint, fix_date date"
    )
    _KEYS = ("fix_date", "device", "x", "y")

    def __init__(self, folder: Folder) -> None:
        self.table = folder / "counts"
        self._contributions = AppendTable(
            folder / "contributions", self._SCHEMA, partition_by=["fix_date"]
        )

    def backfill(self, load_id: int, new_points_df: DataFrame) -> None:
        """Apply a load of timestamped map points, overwriting only the affected date partitions."""
        is_late = utc_date("received_at") > col("fix_date")
        load_counts_df = (
            new_points_df.withColumns(
                {"fix_date": utc_date("gps_time"), **square(CELLS_PER_DEGREE)}
            )
            .groupBy(*self._KEYS)
            .agg(count("*").alias("ct"), count_if(is_late).alias("late_ct"))
        )
        self._contributions.append(
            load_id, load_counts_df.hint("rebalance", "fix_date")
        )

        # Collects only one value per date partition in the load. Filtering on literals enables partition pruning.
        affected_days = (
            self._contributions.read([load_id])
            .select(collect_set(unix_date("fix_date")))
            .first()[0]
        )
        rebuilt_df = (
            self._contributions.read()
            .filter(unix_date("fix_date").isin(affected_days))
            .groupBy(*self._KEYS)
            .agg(F.sum("ct").alias("ct"), F.sum("late_ct").alias("late_ct"))
        )
        writer = rebuilt_df.hint("rebalance", "fix_date").write.partitionBy("fix_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.table.path
        )

    def read(self) -> DataFrame:
        """Return the stored counts; ``late_ct`` counts the points received on a later date than they were recorded."""
        return (
            self.table.spark.read.schema(self._SCHEMA)
            .parquet(self.table.path)
            .select(*self._KEYS, "ct", "late_ct")
        )


def split_loads_by_arrival(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split rows at ascending ``received_at`` cutoffs into loads numbered from 1; nulls go to the last load."""
    received_at = col("received_at")
    remaining_df = df
    for load_id, cutoff in enumerate(cutoffs, start=1):
        yield load_id, remaining_df.filter(received_at < lit(cutoff))
        remaining_df = df.filter((received_at >= lit(cutoff)) | isnull(received_at))
    yield len(cutoffs) + 1, remaining_df


def merge_device_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of bounding boxes over three incremental loads of the flat collection."""
    boxes = DeviceBoxes(ScratchFolder(spark, "device-boxes"))
    for load_id, new_points_df in split_loads_by_arrival(
        points(TableReader(spark, data_dir).flat_fixes()), LOAD_CUTOFFS
    ):
        boxes.merge(load_id, new_points_df)
    return boxes.read()


def refresh_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the block counts of the nested collection's history, then update them with its latest load."""
    counts = BlockCounts(ScratchFolder(spark, "block-counts"), TOWN_STEPS)
    for load_id, new_points_df in split_loads_by_arrival(
        points(TableReader(spark, data_dir).nested_positions()), LOAD_CUTOFFS[-1:]
    ):
        counts.refresh(load_id, new_points_df)
    return counts.read()


def backfill_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts per device and map cell over three loads, backfilling late-arriving fixes."""
    counts = DailyCounts(ScratchFolder(spark, "daily-counts"))
    for load_id, new_points_df in split_loads_by_arrival(
        track_points(TableReader(spark, data_dir).flat_fixes()), LOAD_CUTOFFS
    ):
        counts.backfill(load_id, new_points_df)
    return counts.read()
