"""Block counts and audits for points and boxes read from separate directories of text files."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetgrid.functions.grid import Steps
from fleetgrid.operators.blocks import Grids
from fleetgrid.operators.boxes import CORNERS
from fleetgrid.operators.listings import (
    STRIP_SCHEMA,
    TUPLE_BRACKETS,
    Listings,
    validate_listing_size,
)
from fleetgrid.operators.rectangles import (
    MAX_DIRECT_JOIN_RECTANGLES,
    count_in_device_rectangles,
)
from fleetgrid.operators.skew import find_hot_devices, lookup_join, repartition_lines
from fleetgrid.plans.exports import (
    compute_boxes_with_zeros,
    read_flat_fixes,
    get_unexported_fixes,
    write_box_lines,
    write_point_lines,
)
from fleetgrid.session import run_concurrently
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.scratch import ScratchFolder, stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader
from fleetgrid.sources.text import (
    select_valid_records,
    split_numbered_lines,
    parse_box_lines,
    parse_point_lines,
    read_lines,
    select_rejected_lines,
    restore_files,
    clear_valid_line_text,
)

ARCHIVE_STEPS = Steps(lon=0.05, lat=0.025)
REGION_STEPS = Steps(lon=0.5, lat=0.25)
STAGES = ("points", "boxes", "counts")

# Text readers skip paths that start with an underscore.
_STRIP_TABLE = "_strips/table"


def count_text_folders(
    point_folder: Folder,
    box_folder: Folder,
    output: Folder,
    quarantine: Store,
    lon_step: float,
    lat_step: float,
) -> None:
    """Write one line of blocks and counts per valid box line, and send rejected lines to ``quarantine``.

    A device may have any number of boxes, and duplicate box lines produce duplicate output lines. The same
    text is also stored alongside the output in size-bounded strips. Raises ``ValueError`` if a line exceeds 2 GiB.
    """
    steps = Steps(lon_step, lat_step)
    output.require_absent()
    point_lines, box_lines = run_concurrently(
        output.spark,
        lambda: stage(
            clear_valid_line_text(parse_point_lines(read_lines(point_folder)))
        ).frame,
        lambda: stage(
            clear_valid_line_text(parse_box_lines(read_lines(box_folder)))
        ).frame,
    )
    grids = validate_listing_size(Grids.over(select_valid_records(box_lines), steps))
    counts = _count_on_skewed_grids(select_valid_records(point_lines), grids)

    # Commit the text output last, so its success marker implies that the whole job succeeded.
    listings, _ = run_concurrently(
        output.spark,
        lambda: Listings.build(
            grids, counts, TUPLE_BRACKETS, Store.parquet((output / _STRIP_TABLE).path)
        ),
        lambda: quarantine.replace(
            select_rejected_lines(point_lines).unionByName(
                select_rejected_lines(box_lines)
            )
        ),
    )
    listings.write_lines(output)


def read_text_counts(folder: Folder) -> DataFrame:
    """Read the output of :func:`count_text_folders` as one row per line and block."""
    strips = Store.parquet((folder / _STRIP_TABLE).path).read(
        folder.spark, STRIP_SCHEMA
    )
    return Listings(strips, TUPLE_BRACKETS).blocks()


def run_stages(
    source: Store,
    work_dir: Folder,
    lon_step: float,
    lat_step: float,
    until: str = STAGES[-1],
) -> Folder:
    """Run the point export, box export and count stages through ``until``, and return that stage's directory.

    Rerunning with the same ``work_dir`` resumes after the last completed stage. Each attempt writes
    to its own directory, and a stage is complete only once an attempt has been committed.
    """
    steps = Steps(lon_step, lat_step)
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}, expected one of {STAGES}")

    @cache
    def get_fixes() -> DataFrame:
        return read_flat_fixes(work_dir.spark, source)

    def export_points(folder: Folder) -> None:
        Store.parquet(f"{work_dir.path}/quarantine/fixes").replace(
            get_unexported_fixes(get_fixes())
        )
        write_point_lines(get_fixes(), folder)

    point_folder = (work_dir / "points").write_once(export_points)
    if until == "points":
        return point_folder
    box_folder = (work_dir / "boxes").write_once(
        lambda folder: write_box_lines(compute_boxes_with_zeros(get_fixes()), folder)
    )
    if until == "boxes":
        return box_folder
    quarantine = Store.parquet(f"{work_dir.path}/quarantine/lines")
    return (work_dir / f"counts-{steps.lon}-{steps.lat}").write_once(
        lambda folder: count_text_folders(
            point_folder, box_folder, folder, quarantine, steps.lon, steps.lat
        )
    )


def audit_boxes(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Add each box's device total (``points``), the count ``inside`` it (edges included) and a ``stale`` flag."""
    boxes, points = run_concurrently(
        boxes.sparkSession, lambda: stage(boxes).frame, lambda: stage(points).frame
    )
    device_totals = stage(points.groupBy("device").agg(count("*").alias("points")))
    inside_counts = stage(
        count_in_device_rectangles(points, boxes, closed=True).withColumnRenamed(
            "ct", "inside"
        )
    )
    audited = lookup_join(
        lookup_join(boxes, device_totals, ["device"], "left"),
        inside_counts,
        ["device", *CORNERS],
        "left",
    )
    return audited.fillna(0, ["points", "inside"]).withColumn(
        "stale", col("inside") < col("points")
    )


def block_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived points on the grids of the archived boxes, using text files for input and output."""
    tables = TableReader(spark, data_dir)
    work_dir = ScratchFolder(spark, "text-count")
    point_folder, box_folder = run_concurrently(
        spark,
        lambda: restore_files(tables.read("point_files"), work_dir / "points"),
        lambda: restore_files(tables.read("box_files"), work_dir / "boxes"),
    )
    output = work_dir / "counts"
    quarantine = Store.scratch(spark, "quarantine")
    count_text_folders(
        point_folder,
        box_folder,
        output,
        quarantine,
        ARCHIVE_STEPS.lon,
        ARCHIVE_STEPS.lat,
    )
    return read_text_counts(output)


def block_count_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two export stages, then resume from their output in a second run to compute the counts."""
    source = TableReader(spark, data_dir).store("device_data")
    work_dir = ScratchFolder(spark, "stages")
    run_stages(source, work_dir, REGION_STEPS.lon, REGION_STEPS.lat, until="boxes")
    return read_text_counts(
        run_stages(source, work_dir, REGION_STEPS.lon, REGION_STEPS.lat)
    )


def box_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived box with its device's archived points to find stale and unused boxes."""
    tables = TableReader(spark, data_dir)
    boxes = select_valid_records(
        parse_box_lines(split_numbered_lines(tables.read("box_files")))
    )
    point_lines = repartition_lines(split_numbered_lines(tables.read("point_files")))
    return audit_boxes(boxes, select_valid_records(parse_point_lines(point_lines)))


def _count_on_skewed_grids(points: DataFrame, grids: Grids) -> DataFrame:
    """Count like ``Grids.count``, but avoid joining every point to every grid for devices with many grids."""
    hot_devices = find_hot_devices(grids.shapes.frame, MAX_DIRECT_JOIN_RECTANGLES)
    if not hot_devices.rows:
        return grids.count(points)
    regular_grids, hot_grids = (
        Grids.of(
            lookup_join(grids.shapes.frame, hot_devices, ["device"], how), grids.steps
        )
        for how in ("anti", "semi")
    )
    hot_blocks = hot_grids.all_blocks()
    rectangles = hot_blocks.select(
        "device",
        col("b_lon").alias("lo_lon"),
        col("b_lat").alias("lo_lat"),
        (col("b_lon") + grids.steps.lon).alias("hi_lon"),
        (col("b_lat") + grids.steps.lat).alias("hi_lat"),
    )
    counts = count_in_device_rectangles(points, rectangles, closed=False)
    hot_counts = stage(
        counts.selectExpr("device", "lo_lon AS b_lon", "lo_lat AS b_lat", "ct").filter(
            "ct > 0"
        )
    )
    regular_counts = regular_grids.count(points)
    return regular_counts.unionByName(
        lookup_join(hot_blocks, hot_counts, ["device", "b_lon", "b_lat"]).select(
            *regular_counts.columns
        )
    )
