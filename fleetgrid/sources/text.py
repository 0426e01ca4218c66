"""Read, write and parse line-delimited text files of points, boxes, axes or counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    left,
    length,
    posexplode,
    split,
    when,
)

from fleetgrid.functions.positions import PLACEHOLDER_DEVICE, all_finite
from fleetgrid.functions.tuple_text import (
    BOX_LAYOUT,
    POINT_LAYOUT,
    LineLayout,
    is_blank,
)
from fleetgrid.sources.folders import Folder, create_marker_writer


def read_lines(folder: Folder) -> DataFrame:
    """Read each line as ``file_path`` and ``line_text``. LF is the only line separator; large files are split."""
    lines = folder.spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_path"), col("value").alias("line_text")
    )


def read_whole_files(folder: Folder) -> DataFrame:
    """Read each file as one row of ``file_path`` and ``file_text``, for jobs that need line numbers."""
    files = folder.spark.read.text(
        folder.path, wholetext=True, recursiveFileLookup=True
    )
    return files.select(
        col("_metadata.file_path").alias("file_path"), col("value").alias("file_text")
    )


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode whole files into rows of ``file_path``, 1-based ``line_no`` and ``line_text``."""
    lines = files.filter("file_text != ''").select(
        "file_path", posexplode(split(_strip_trailing_newline(), "\n"))
    )
    return lines.selectExpr("file_path", "pos + 1L AS line_no", "col AS line_text")


def restore_files(files: DataFrame, folder: Folder) -> Folder:
    """Write archived file contents (``file_text``) back to a text directory, preserving every line."""
    write_lines(files.filter("file_text != ''"), _strip_trailing_newline(), folder)
    return folder


def write_lines(df: DataFrame, line_col: Column, folder: Folder) -> None:
    """Write one line per row to a directory that must not already exist."""
    create_marker_writer(df.select(line_col)).mode("errorifexists").text(
        folder.path, lineSep="\n"
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse point lines, adding ``status`` and, for 'ok' lines, ``device``, ``lon`` and ``lat``."""
    return _parse(lines, POINT_LAYOUT)


def parse_box_lines(lines: DataFrame) -> DataFrame:
    """Parse box lines, adding ``status`` and, for 'ok' lines, ``device`` and the four corner coordinates."""
    return _parse(lines, BOX_LAYOUT)


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed fields of lines with status 'ok'."""
    return parsed_df.filter(col("status") == "ok").drop(
        "file_path", "line_no", "line_text", "status"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the 'broken' and 'placeholder' lines with their file path and rejection reason."""
    rejected_df = parsed_df.filter(col("status").isin("broken", "placeholder"))
    return rejected_df.select("file_path", "line_text", col("status").alias("reason"))


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for 'ok' lines, since only their parsed fields are needed."""
    return parsed_df.withColumn(
        "line_text", when(col("status") != "ok", col("line_text"))
    )


def _strip_trailing_newline() -> Column:
    text = col("file_text")
    return when(text.endswith("\n"), left(text, length(text) - 1)).otherwise(text)


def _parse(lines: DataFrame, layout: LineLayout) -> DataFrame:
    # Wrap the match in a generator so it is evaluated once per line, not again by each downstream filter.
    matched_df = lines.select("*", inline(array(layout.parse("line_text"))))
    status = (
        when(isnull("device") & is_blank("line_text"), "blank")
        .when(~all_finite(*layout.numbers), "broken")
        .when(col("device") == PLACEHOLDER_DEVICE, "placeholder")
        .otherwise("ok")
    )
    field_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in ("device", *layout.numbers)
    ]
    return matched_df.withColumn("status", status).selectExpr(
        *lines.columns, "status", *field_exprs
    )
