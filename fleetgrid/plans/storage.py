"""Location history storage: device lookup, pagination, hourly compaction, spatial partitioning and purging."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fleetgrid.functions.clock import SECONDS_PER_HOUR, period_index, period_start
from fleetgrid.functions.columns import integer_divide
from fleetgrid.functions.positions import (
    ZeroRule,
    valid_entry_points,
    entry_positions,
    rejection_reason,
    has_position,
    is_valid_device_code,
)
from fleetgrid.operators.fixes import (
    map_points,
    points,
    select_rejected_fixes,
    timed_points,
)
from fleetgrid.operators.sequences import Sequences, preceding_sum
from fleetgrid.operators.skew import lookup_join
from fleetgrid.operators.tracks import TRACK_ORDER
from fleetgrid.session import run_concurrently
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.scratch import ScratchFolder, StagedTable, stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader

LOOKUP_DEVICE = "990100004102563"
CITY_CENTRE = {"lo_lon": 12.38, "lo_lat": 18.24, "hi_lon": 12.46, "hi_lat": 18.31}
RETIRED_BEFORE = datetime(2025, 3, 17, tzinfo=UTC)
POINTS_PER_PAGE = 1000

AREA_DEGREES = 4
_AREA_STORE_SCHEMA = "doc_id bigint, device string, lon double, lat double, gps_time timestamp, area_x int, area_y int"


def get_device_positions(fixes: DataFrame, device: str) -> DataFrame:
    """Return all finite positions for an exact device code. The predicate is pushed down to the source."""
    device_fixes = fixes.filter((col("device") == device) & has_position(ZeroRule.KEEP))
    return device_fixes.select("source", "doc_id", "pos", "lon", "lat", "gps_time")


def paginate_history(point_lists: DataFrame, page_size: int) -> DataFrame:
    """Concatenate each device's ``points`` arrays in ``doc_id`` order and split them into pages of ``page_size``.

    The arrays are never exploded: a running total gives each array's offset, which determines where it is sliced.
    """
    size = array_size("points")
    offset = col("offset")
    page_no = col("page_no")
    with_offsets = (
        Sequences.of(point_lists, ["device"], ["doc_id"])
        .annotate(offset=preceding_sum(size))
        .rows.filter(size > 0)
    )

    page_range = sequence(
        integer_divide(offset, page_size), integer_divide(offset + size - 1, page_size)
    )
    slice_start = greatest(page_no * page_size - offset, lit(0))
    page_slice = F.slice(
        "points",
        (slice_start + 1).cast("int"),
        ((page_no + 1) * page_size - offset - slice_start).cast("int"),
    )
    return (
        with_offsets.withColumn("page_no", explode(page_range))
        .groupBy("device", "page_no")
        .agg(
            flatten(
                sort_array(collect_list(struct("doc_id", page_slice.alias("piece"))))[
                    "piece"
                ]
            ).alias("points")
        )
        .select("device", "page_no", size.alias("n_points"), "points")
    )


def pack_by_hour(
    fixes: DataFrame, target_store: Store, quarantine_store: Store
) -> DataFrame:
    """Overwrite ``target_store`` with one nested document of timestamped points per device and UTC hour.

    Each document takes the minimum ``doc_id`` and the latest ``received_at`` of its fixes. Rejected fixes go to
    ``quarantine_store``. Skewed device-hours are sorted in slices by separate tasks and then concatenated.
    """
    rejected_fixes = select_rejected_fixes(
        fixes, coalesce(rejection_reason(), when(isnull("gps_time"), "no_clock"))
    )
    gps_points = timed_points(fixes).withColumn(
        "hour", period_index("gps_time", SECONDS_PER_HOUR)
    )
    hourly_sequences = Sequences.of(gps_points, ["device", "hour"], TRACK_ORDER)
    sorted_fixes_expr = (
        "sort_array(collect_list(struct(gps_time, doc_id, coordinates, speed_kmh)))"
    )
    data_expr = f"transform({sorted_fixes_expr}, fix -> struct(struct(fix.coordinates) AS gps, fix.gps_time, fix.speed_kmh)) AS data"
    metadata_aggregates = [
        F.min("doc_id").alias("doc_id"),
        F.max("received_at").alias("received_at"),
    ]
    packed = hourly_sequences.sliced.groupBy(*hourly_sequences.slice_keys).agg(
        expr(data_expr), *metadata_aggregates
    )
    if hourly_sequences.any_split:
        sorted_slices = sort_array(
            collect_list(struct(hourly_sequences.slice_keys[-1], "data"))
        )
        packed = packed.groupBy("device", "hour").agg(
            flatten(sorted_slices["data"]).alias("data"), *metadata_aggregates
        )
    documents = packed.selectExpr(
        "doc_id", "device AS devicecode", "data", "received_at"
    )
    stored_documents, _ = run_concurrently(
        fixes.sparkSession,
        lambda: target_store.replace(documents),
        lambda: quarantine_store.replace(rejected_fixes),
    )
    return stored_documents


def write_area_store(valid_points: DataFrame, folder: Folder) -> None:
    """Write points to a new Parquet folder, partitioned by map area and sorted by position.

    Tasks are range-partitioned on the full sort key rather than by area, so a skewed area such as a capital city
    is spread over many files. Min/max statistics then let queries skip most files within that area as well.
    """
    partition_cols = {
        "area_x": floor(col("lon") / AREA_DEGREES),
        "area_y": floor(col("lat") / AREA_DEGREES),
    }
    sort_keys = [*partition_cols, floor(col("lon") * 16), "lat", "doc_id"]
    area_points = valid_points.select(
        "doc_id", "device", "lon", "lat", "gps_time"
    ).withColumns(partition_cols)
    area_points.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy(*partition_cols).parquet(folder.path)


def read_rectangle(
    folder: Folder, lo_lon: float, lo_lat: float, hi_lon: float, hi_lat: float
) -> DataFrame:
    """Read the points in a bounding box (upper bounds exclusive), pruning area partitions outside it."""
    area_points = folder.spark.read.schema(_AREA_STORE_SCHEMA).parquet(folder.path)
    for partition_col, coord_col, lower, upper in (
        ("area_x", "lon", lo_lon, hi_lon),
        ("area_y", "lat", lo_lat, hi_lat),
    ):
        partition_filter = col(partition_col).between(
            math.floor(lower / AREA_DEGREES), math.floor(upper / AREA_DEGREES)
        )
        area_points = area_points.filter(
            partition_filter & (col(coord_col) >= lower) & (col(coord_col) < upper)
        )
    return area_points.drop("area_x", "area_y")


def find_retired_devices(owners: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the device codes whose bindings all ended before ``cutoff``."""
    has_ended = coalesce(col("unbound_at") < lit(cutoff), lit(False))
    device_status = (
        owners.filter(isnotnull("devicecode"))
        .groupBy("devicecode")
        .agg(every(has_ended).alias("retired"))
    )
    return device_status.filter("retired")


def purge_collection_copy(
    documents: DataFrame, copy_folder: Folder, retired_devices: StagedTable
) -> DataFrame:
    """Delete retired devices' documents from a stored copy of a collection and return before/after counts per device.

    The copy is rebuilt from ``documents`` if it is missing or an interrupted run left it incomplete. It is
    partitioned by ``part``. Only partitions containing retired devices are rewritten, once each, and they replace
    the old ones after all are committed. The source is never modified.
    """

    def read_copy() -> DataFrame:
        return copy_folder.spark.read.schema(
            f"{documents.schema.toDDL()}, part int"
        ).parquet(copy_folder.path)

    def count_docs_by_device(count_col: str) -> DataFrame:
        return (
            read_copy()
            .filter(isnotnull("devicecode"))
            .groupBy("devicecode")
            .agg(count("*").alias(count_col))
        )

    if copy_folder.read_note("state") != "whole":
        with_partition_id = documents.withColumn("part", spark_partition_id())
        with_partition_id.write.partitionBy("part").mode("overwrite").parquet(
            copy_folder.path
        )
    counts_before = stage(
        count_docs_by_device("docs_before").join(
            retired_devices.frame, "devicecode", "left"
        ),
        found=count("retired"),
    )
    if counts_before.measures["found"]:
        partition_devices = lookup_join(
            read_copy().select("part", "devicecode").distinct(),
            retired_devices,
            ["devicecode"],
            "left",
        )
        partition_stats = partition_devices.groupBy("part").agg(
            count("retired").alias("gone"), count("*").alias("codes")
        )
        is_fully_purged = dict(
            partition_stats.filter("gone > 0")
            .selectExpr("part", "gone = codes")
            .collect()
        )
        retained_docs = lookup_join(
            read_copy().filter(col("part").isin(*is_fully_purged)),
            retired_devices,
            ["devicecode"],
            "anti",
        )
        copy_folder.write_note("state", "changing")
        writer = (
            retained_docs.select(*read_copy().columns)
            .write.partitionBy("part")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(copy_folder.path)
        for partition_id in filter(is_fully_purged.get, is_fully_purged):
            documents.limit(0).write.mode("overwrite").parquet(
                f"{copy_folder.path}/part={partition_id}"
            )
    copy_folder.write_note("state", "whole")
    return counts_before.frame.join(
        count_docs_by_device("docs_after"), "devicecode", "left"
    ).select(
        col("devicecode").alias("device"),
        isnotnull("retired").alias("retired"),
        "docs_before",
        zeroifnull("docs_after").alias("docs_after"),
    )


def device_lookup(
    spark: SparkSession, data_dir: str, device: str = LOOKUP_DEVICE
) -> DataFrame:
    """Fetch all reported positions of one device from both collections."""
    return get_device_positions(TableReader(spark, data_dir).all_fixes(), device)


def device_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each device's uploads into pages of 1000 points, so that each stays within the document size limit."""
    uploads = (
        TableReader(spark, data_dir)
        .read("location_data")
        .filter(is_valid_device_code("devicecode"))
    )
    point_lists = uploads.select(
        col("devicecode").alias("device"),
        "doc_id",
        valid_entry_points("data").alias("points"),
    )
    return paginate_history(point_lists, POINTS_PER_PAGE)


def flat_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each device's flat points in ingestion order, in pages of 1000."""
    valid_points = points(TableReader(spark, data_dir).flat_fixes())
    return paginate_history(
        valid_points.selectExpr(
            "device", "doc_id", "array(struct(lon, lat)) AS points"
        ),
        POINTS_PER_PAGE,
    )


def pack_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the flat collection to one nested document per device and hour, and summarize the written documents."""
    fixes = TableReader(spark, data_dir).flat_fixes()
    return pack_by_hour(
        fixes, Store.scratch(spark, "nested"), Store.scratch(spark, "quarantine")
    ).select(
        col("devicecode").alias("device"),
        period_start(
            period_index(col("data")[0]["gps_time"], SECONDS_PER_HOUR), SECONDS_PER_HOUR
        ).alias("hour_start"),
        F.size("data").cast("long").alias("n_points"),
        entry_positions("data").alias("points"),
    )


def tiled_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all flat points partitioned by map area, then query the city centre using partition pruning."""
    folder = ScratchFolder(spark, "areas")
    write_area_store(map_points(TableReader(spark, data_dir).flat_fixes()), folder)
    return read_rectangle(folder, **CITY_CENTRE)


def purge_retired_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the history of devices that no longer have an owner from copies of both collections."""
    tables = TableReader(spark, data_dir)
    copies_folder = ScratchFolder(spark, "copies")
    retired_devices = stage(
        find_retired_devices(tables.read("device_owners"), RETIRED_BEFORE)
    )

    def purge_table(source: str, table_name: str) -> DataFrame:
        return purge_collection_copy(
            tables.read(table_name), copies_folder / table_name, retired_devices
        ).select(lit(source).alias("source"), "*")

    flat_report, nested_report = run_concurrently(
        spark,
        lambda: purge_table("flat", "device_data"),
        lambda: purge_table("nested", "location_data"),
    )
    return flat_report.unionByName(nested_report)
