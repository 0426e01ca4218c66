"""Export the flat collection to text folders: points, bounding boxes and grid axes.

Each export fails before writing anything if the output folder already exists, and never writes a placeholder line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_json,
    when,
)

from fleetgrid import schemas
from fleetgrid.functions.grid import Steps
from fleetgrid.functions.positions import ZeroRule, rejection_reason
from fleetgrid.functions.tuple_text import (
    BOX_LAYOUT,
    POINT_LAYOUT,
    axis_line,
    is_serialisable_code,
)
from fleetgrid.operators.blocks import with_axis_edges, compute_grid_shapes
from fleetgrid.operators.boxes import CORNERS, compute_bounding_boxes
from fleetgrid.operators.fixes import flat_fixes, points, select_rejected_fixes
from fleetgrid.operators.listings import LONGEST_STRING_BYTES, validate_string_length
from fleetgrid.operators.skew import lookup_join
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
    read_whole_files,
    select_rejected_lines,
    write_lines,
)

AXES_SCHEMA = "device string, lons array<double>, lats array<double>"

# Lower bound on the serialised size of each edge in an axis with 100 million distinct edges.
_EDGE_BYTES = 9


def read_flat_fixes(spark: SparkSession, source: Store) -> DataFrame:
    """Read the fixes of a flat collection as a snapshot that can be scanned multiple times."""
    return source.snapshot(flat_fixes(source.read(spark, schemas.FLAT_DOCUMENTS)))


def export_points(source: Store, folder: Folder, quarantine: Store) -> None:
    """Write a line for each finite position other than (0, 0); all other rows go to ``quarantine``."""
    folder.require_absent()
    fixes_df = read_flat_fixes(folder.spark, source)
    run_concurrently(
        folder.spark,
        lambda: write_point_lines(fixes_df, folder),
        lambda: quarantine.replace(get_unexported_fixes(fixes_df)),
    )


def export_boxes(
    source: Store, folder: Folder, target: Store, quarantine: Store
) -> DataFrame:
    """Write each device's bounding box, including zero coordinates, to ``target`` and as text lines."""
    folder.require_absent()
    fixes_df = read_flat_fixes(folder.spark, source)
    boxes_df, _ = run_concurrently(
        folder.spark,
        lambda: target.replace(compute_boxes_with_zeros(fixes_df)),
        lambda: quarantine.replace(
            select_rejected_fixes(fixes_df, rejection_reason(ZeroRule.KEEP))
        ),
    )
    write_box_lines(boxes_df, folder)
    return boxes_df


def export_axes(
    source: Store,
    folder: Folder,
    quarantine: Store,
    lon_step: float = 1.0,
    lat_step: float = 1.0,
) -> None:
    """Write one line per device with the grid edges over its bounding box, including zero coordinates.

    The lines are JSON objects, which unlike the point and box lines can represent any device code.
    No device is skipped; a line larger than 2 GiB raises ``ValueError`` before anything is written.
    """
    steps = Steps(lon_step, lat_step)
    folder.require_absent()
    fixes_df = read_flat_fixes(folder.spark, source)
    axes_df = _with_axes(compute_boxes_with_zeros(fixes_df), steps)
    run_concurrently(
        folder.spark,
        lambda: write_lines(axes_df, to_json(struct("device", "lons", "lats")), folder),
        lambda: quarantine.replace(
            select_rejected_fixes(fixes_df, rejection_reason(ZeroRule.KEEP))
        ),
    )


def convert_box_folder(
    box_folder: Folder,
    output: Folder,
    quarantine: Store,
    lon_step: float = 1.0,
    lat_step: float = 1.0,
) -> DataFrame:
    """Write the grid edges for each valid box line in the tuple format that legacy axis readers expect.

    Returns each written ``axis_line`` with the ``file_path`` and ``line_no`` of its box. Invalid lines go to
    ``quarantine``.
    """
    steps = Steps(lon_step, lat_step)
    output.require_absent()
    lines_df = stage(
        parse_box_lines(split_numbered_lines(read_whole_files(box_folder)))
    ).frame
    axes_df = _with_axes(
        lines_df.filter("status = 'ok'").drop("line_text", "status"), steps
    )
    run_concurrently(
        output.spark,
        lambda: write_lines(axes_df, axis_line(), output),
        lambda: quarantine.replace(select_rejected_lines(lines_df)),
    )
    return axes_df.select(
        "file_path", "line_no", "device", axis_line().alias("axis_line")
    )


def compute_boxes_with_zeros(fixes_df: DataFrame) -> DataFrame:
    """Compute each device's bounding box over all its finite positions, including zero coordinates."""
    return compute_bounding_boxes(points(fixes_df, ZeroRule.KEEP)).select(
        "device", *CORNERS
    )


def write_point_lines(fixes_df: DataFrame, folder: Folder) -> None:
    """Write a line for each finite position other than (0, 0) that has a serialisable device code."""
    write_lines(
        points(fixes_df, ZeroRule.EXACT).filter(is_serialisable_code()),
        POINT_LAYOUT.line(),
        folder,
    )


def get_unexported_fixes(fixes_df: DataFrame) -> DataFrame:
    """Return the fixes that :func:`write_point_lines` skips, with the rejection reason."""
    return select_rejected_fixes(
        fixes_df,
        coalesce(
            rejection_reason(ZeroRule.EXACT),
            when(~is_serialisable_code(), "unwritable_device"),
        ),
    )


def write_box_lines(boxes_df: DataFrame, folder: Folder) -> None:
    """Write a line for each box that has a serialisable device code."""
    write_lines(boxes_df.filter(is_serialisable_code()), BOX_LAYOUT.line(), folder)


def export_points_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat collection's valid positions as text lines, and read them back."""
    folder = ScratchFolder(spark, "points")
    export_points(
        TableReader(spark, data_dir).store("device_data"),
        folder,
        Store.scratch(spark, "quarantine"),
    )
    return select_valid_records(parse_point_lines(read_lines(folder)))


def export_device_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each device's bounding box as text lines and as a collection, and read the collection back."""
    source = TableReader(spark, data_dir).store("device_data")
    folder = ScratchFolder(spark, "box-lines")
    return export_boxes(
        source,
        folder,
        Store.scratch(spark, "boxes"),
        Store.scratch(spark, "quarantine"),
    )


def export_device_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each device's one-degree grid edges as text lines, and read them back."""
    folder = ScratchFolder(spark, "axes")
    export_axes(
        TableReader(spark, data_dir).store("device_data"),
        folder,
        Store.scratch(spark, "quarantine"),
    )
    return spark.read.schema(AXES_SCHEMA).json(folder.path)


def export_axis_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived box files to a folder, and convert their lines to axis lines in tuple format."""
    work_dir = ScratchFolder(spark, "axis-lines")
    files_df = stage(
        TableReader(spark, data_dir)
        .read("box_files")
        .withColumn("file", monotonically_increasing_id())
    ).frame
    files_df.select("file_text", "file").write.partitionBy("file").text(
        (work_dir / "boxes").path
    )
    lines_df = convert_box_folder(
        work_dir / "boxes", work_dir / "axes", Store.scratch(spark, "quarantine")
    )
    with_file_id_df = lines_df.withColumn(
        "file", regexp_extract("file_path", r".*/file=(\d+)/", 1).cast("long")
    )
    return lookup_join(
        with_file_id_df.drop("file_path"), stage(files_df.drop("file_text")), ["file"]
    ).select(*lines_df.columns)


def _with_axes(boxes_df: DataFrame, steps: Steps) -> DataFrame:
    line_bytes = expr("double(n_lon) + n_lat") * _EDGE_BYTES
    staged_shapes = stage(
        compute_grid_shapes(boxes_df, steps),
        too_long=count_if(line_bytes > LONGEST_STRING_BYTES),
    )
    if staged_shapes.measures["too_long"]:
        validate_string_length(staged_shapes.frame, line_bytes)
    return with_axis_edges(staged_shapes.frame, steps)
