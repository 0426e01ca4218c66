"""Grid counts and movement analytics for vehicle trackers.

A STORE is the path of a Parquet table, or a JSON object with the "format" of a Spark data source and
its options. In JSON values, ${NAME} stands for that environment variable, which keeps credentials
off the command line.
"""

import json
import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetgrid import schemas
from fleetgrid.catalog import discover_standard_jobs
from fleetgrid.functions.grid import Steps, is_valid_step
from fleetgrid.functions.positions import ZeroRule
from fleetgrid.operators.blocks import Grids
from fleetgrid.operators.boxes import BOX_SCHEMA
from fleetgrid.operators.fixes import flat_fixes, nested_positions, points, track_points
from fleetgrid.operators.rectangles import build_site_index
from fleetgrid.plans import (
    block_counts,
    exports,
    incremental,
    ingest,
    storage,
    text_counts,
)
from fleetgrid.session import build_session, temporary_settings
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.relational import RelationalTable
from fleetgrid.sources.scratch import scratch_scope
from fleetgrid.sources.stores import Store
from fleetgrid.sources.text import read_whole_files
from fleetgrid.streaming import alerts, intake, tallies
from fleetgrid.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]

_COMMANDS: dict[Command, Sequence[Argument]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, validating its arguments before Spark starts and removing its scratch tables afterwards."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "finish", False) and args.every is not None:
        parser.error("a job that keeps running cannot be finished")
    spark = SparkSession.getActiveSession() or build_session(
        f"fleetgrid {args.command}"
    )
    with scratch_scope():
        args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


def _step(text: str) -> float:
    if not is_valid_step(float(text)):
        raise ArgumentTypeError(f"a step must be positive and finite, got {text}")
    return float(text)


def _json_options(text: str) -> dict[str, str]:
    """Parse JSON options and expand environment variables. Errors omit the input, which may contain credentials."""
    try:
        items = json.loads(text).items()
        return {
            key: re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], str(value))
            for key, value in items
        }
    except (ValueError, AttributeError):
        raise ArgumentTypeError("expected a JSON object") from None
    except KeyError as missing_var:
        raise ArgumentTypeError(
            f"the environment variable {missing_var} is not set"
        ) from None


def _parse_store(text: str) -> Store:
    if not text.lstrip().startswith("{"):
        return Store.parquet(text)
    options = _json_options(text)
    return Store.documents(options.pop("format", "parquet"), options)


def _store_arg(flag: str, help_text: str) -> Argument:
    return flag, {
        "type": _parse_store,
        "required": True,
        "metavar": "STORE",
        "help": help_text,
    }


def _folder_arg(flag: str, help_text: str) -> Argument:
    return flag, {"required": True, "metavar": "FOLDER", "help": help_text}


_POSITIONAL_STEP_ARGS = [
    (f"{axis}_step", {"type": _step, "help": "block size in degrees"})
    for axis in ("lon", "lat")
]
_REQUIRED_STEP_ARGS = [
    (f"--{axis}-step", {"type": _step, "required": True}) for axis in ("lon", "lat")
]
_OPTIONAL_STEP_ARGS = [
    (f"--{axis}-step", {"type": _step, "default": 1.0}) for axis in ("lon", "lat")
]
_ZERO_RULE_ARG = (
    "--zero-rule",
    {"type": ZeroRule, "choices": list(ZeroRule), "default": ZeroRule.AXIS},
)
_SOURCE_ARG = _store_arg("--source", "the collection to read")
_TARGET_ARG = _store_arg("--target", "the collection to replace")
_QUARANTINE_ARG = _store_arg(
    "--quarantine", "the table to replace with the rejected input"
)
_OUTPUT_ARG = _folder_arg("--output", "a folder that does not exist yet")
_TABLES_ARG = _folder_arg(
    "--tables", "the folder with device_data.parquet and the other tables"
)
_LOAD_ARGS = [
    (
        "load",
        {
            "type": int,
            "help": "the load's number; numbers must rise, and repeating one changes nothing",
        },
    ),
    _store_arg("--source", "the documents of this load"),
    _folder_arg("--work", "where the table is kept"),
]
_JDBC_ARGS = [
    ("--url", {"required": True, "help": "the JDBC address"}),
    ("--table", {"required": True}),
    (
        "--options",
        {
            "type": _json_options,
            "default": {},
            "help": "JDBC options such as user and password, as JSON",
        },
    ),
]
_STREAMING_ARGS = [
    _store_arg("--feed", "the stream of documents"),
    _folder_arg("--work", "where the job keeps its tables and checkpoints"),
    (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running with a batch this often; by default catch up and stop",
        },
    ),
    (
        "--finish",
        {
            "action": "store_true",
            "help": "the feed has ended: catch up and write out all that is held back",
        },
    ),
]


@_register_command(
    *_REQUIRED_STEP_ARGS, _SOURCE_ARG, _TARGET_ARG, _QUARANTINE_ARG, _ZERO_RULE_ARG
)
def _count_nested(spark: SparkSession, args: Namespace) -> None:
    """Count each device's points per block from nested uploads."""
    grid_options = {
        "lon_step": args.lon_step,
        "lat_step": args.lat_step,
        "zero_rule": args.zero_rule,
    }
    block_counts.count_nested_collection(
        spark, args.source, args.target, args.quarantine, **grid_options
    )


@_register_command(
    *_POSITIONAL_STEP_ARGS, _SOURCE_ARG, _TARGET_ARG, _QUARANTINE_ARG, _ZERO_RULE_ARG
)
def _count_flat(spark: SparkSession, args: Namespace) -> None:
    """Count each device's points per block from flat documents."""
    stores = args.source, args.target, args.quarantine
    block_counts.count_flat_collection(
        spark, *stores, args.lon_step, args.lat_step, args.zero_rule
    )


@_register_command(
    *_POSITIONAL_STEP_ARGS,
    _folder_arg("--points", "point lines"),
    _folder_arg("--boxes", "box lines"),
    _OUTPUT_ARG,
    _QUARANTINE_ARG,
)
def _count_text(spark: SparkSession, args: Namespace) -> None:
    """Count points per block from text files of points and bounding boxes."""
    folders = [Folder(spark, path) for path in (args.points, args.boxes, args.output)]
    text_counts.count_text_folders(
        *folders, args.quarantine, args.lon_step, args.lat_step
    )


@_register_command(
    *_POSITIONAL_STEP_ARGS,
    _SOURCE_ARG,
    _folder_arg("--work", "where the stages are kept"),
    ("--until", {"choices": text_counts.STAGES, "default": text_counts.STAGES[-1]}),
)
def _count_staged(spark: SparkSession, args: Namespace) -> None:
    """Export points, export boxes and count, resuming after the last completed stage; print the final output path."""
    print(
        text_counts.run_stages(
            args.source,
            Folder(spark, args.work),
            args.lon_step,
            args.lat_step,
            args.until,
        ).path
    )


@_register_command(_SOURCE_ARG, _OUTPUT_ARG, _QUARANTINE_ARG)
def _export_points(spark: SparkSession, args: Namespace) -> None:
    """Write the valid positions from flat documents as text lines."""
    exports.export_points(args.source, Folder(spark, args.output), args.quarantine)


@_register_command(_SOURCE_ARG, _OUTPUT_ARG, _TARGET_ARG, _QUARANTINE_ARG)
def _export_boxes(spark: SparkSession, args: Namespace) -> None:
    """Publish each device's bounding box as text lines and as a collection."""
    exports.export_boxes(
        args.source, Folder(spark, args.output), args.target, args.quarantine
    )


@_register_command(_SOURCE_ARG, _OUTPUT_ARG, _QUARANTINE_ARG, *_OPTIONAL_STEP_ARGS)
def _export_axes(spark: SparkSession, args: Namespace) -> None:
    """Write each device's grid edges as text lines."""
    exports.export_axes(
        args.source,
        Folder(spark, args.output),
        args.quarantine,
        args.lon_step,
        args.lat_step,
    )


@_register_command(
    _folder_arg("--boxes", "box lines"),
    _OUTPUT_ARG,
    _QUARANTINE_ARG,
    *_OPTIONAL_STEP_ARGS,
)
def _convert_boxes(spark: SparkSession, args: Namespace) -> None:
    """Convert bounding box lines to grid axis lines in tuple format."""
    folders = Folder(spark, args.boxes), Folder(spark, args.output)
    exports.convert_box_folder(*folders, args.quarantine, args.lon_step, args.lat_step)


@_register_command(
    ("kind", {"choices": ("points", "boxes")}),
    _folder_arg("--lines", "the text files"),
    _TARGET_ARG,
    _QUARANTINE_ARG,
)
def _import_text(spark: SparkSession, args: Namespace) -> None:
    """Load point or box lines into a typed table, each with its source file and line number."""
    loader = ingest.load_point_files if args.kind == "points" else ingest.load_box_files
    loader(read_whole_files(Folder(spark, args.lines)), args.target, args.quarantine)


@_register_command(*_JDBC_ARGS)
def _describe_table(spark: SparkSession, args: Namespace) -> None:
    """Print the schema of a relational table without reading its rows."""
    for column in (
        RelationalTable(args.url, args.table, args.options).describe(spark).collect()
    ):
        print(
            column.column_name,
            column.data_type,
            "null" if column.nullable else "not null",
        )


@_register_command(
    *_JDBC_ARGS,
    _TARGET_ARG,
    ("--split-by", {"help": "an integer column by whose ranges to read in parallel"}),
    ("--connections", {"type": int, "default": 8}),
)
def _import_table(spark: SparkSession, args: Namespace) -> None:
    """Copy a whole relational table."""
    table = RelationalTable(args.url, args.table, args.options)
    ingest.copy_relational_table(
        spark, table, args.target, args.split_by, args.connections
    )


@_register_command(("device", {"help": "the exact code"}), _TABLES_ARG, _OUTPUT_ARG)
def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Write all reported positions of one device as Parquet."""
    storage.device_lookup(spark, args.tables, args.device).write.parquet(args.output)


@_register_command(*_LOAD_ARGS)
def _merge_boxes(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of flat documents into a table of bounding boxes."""
    new_points = points(flat_fixes(args.source.read(spark, schemas.FLAT_DOCUMENTS)))
    incremental.DeviceBoxes(Folder(spark, args.work)).merge(args.load, new_points)


@_register_command(*_LOAD_ARGS, *_REQUIRED_STEP_ARGS)
def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Update a table of block counts with a batch of nested uploads."""
    new_points = points(
        nested_positions(args.source.read(spark, schemas.NESTED_DOCUMENTS))
    )
    counts = incremental.BlockCounts(
        Folder(spark, args.work), Steps(args.lon_step, args.lat_step)
    )
    counts.refresh(args.load, new_points)


@_register_command(*_LOAD_ARGS)
def _backfill_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill a table of daily counts with a batch of flat documents."""
    new_points = track_points(
        flat_fixes(args.source.read(spark, schemas.FLAT_DOCUMENTS))
    )
    incremental.DailyCounts(Folder(spark, args.work)).backfill(args.load, new_points)


@_register_command(
    (
        "job",
        {
            "choices": discover_standard_jobs(),
            "metavar": "JOB",
            "help": "one of %(choices)s",
        },
    ),
    _TABLES_ARG,
    _OUTPUT_ARG,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run any job with its default parameters and write the result as Parquet."""
    Folder(spark, args.output).require_absent()
    discover_standard_jobs()[args.job](spark, args.tables).write.parquet(args.output)


@_register_command(*_STREAMING_ARGS)
def _live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Flatten and validate incoming uploads."""
    _run_streaming_job(
        intake.PointIngest(
            _read_upload_stream(spark, args.feed), Folder(spark, args.work)
        ),
        args,
    )


@_register_command(
    *_STREAMING_ARGS,
    *_REQUIRED_STEP_ARGS,
    _store_arg("--boxes", "one box per device, which must not change between runs"),
)
def _live_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the points of incoming uploads on fixed grids."""
    grids = Grids.over(
        args.boxes.read(spark, BOX_SCHEMA), Steps(args.lon_step, args.lat_step)
    )
    _run_streaming_job(
        tallies.LiveBlockCounts(
            _read_upload_stream(spark, args.feed), Folder(spark, args.work), grids
        ),
        args,
    )


_FLAT_STREAM_JOBS = {
    "dedupe": intake.FixDeduplication,
    "positions": tallies.LatestPositions,
    "heatmap": tallies.WindowHeatmap,
    "sessions": tallies.ReportingSessions,
    "box-growth": alerts.BoxGrowth,
}


@_register_command(("job", {"choices": _FLAT_STREAM_JOBS}), *_STREAMING_ARGS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job whose only input is the stream of flat documents."""
    _run_streaming_job(
        _FLAT_STREAM_JOBS[args.job](
            _documents(spark, args.feed), Folder(spark, args.work)
        ),
        args,
    )


@_register_command(*_STREAMING_ARGS, _store_arg("--zones", "the map zones"))
def _live_crossings(spark: SparkSession, args: Namespace) -> None:
    """Emit an event whenever a vehicle enters or leaves a site."""
    site_index = build_site_index(args.zones.read(spark, schemas.MAP_ZONES))
    _run_streaming_job(
        alerts.ZoneCrossings(
            _documents(spark, args.feed), Folder(spark, args.work), site_index
        ),
        args,
    )


@_register_command(
    *_STREAMING_ARGS, _store_arg("--uploads", "the stream of nested documents")
)
def _live_match(spark: SparkSession, args: Namespace) -> None:
    """Match the stream of flat documents against the stream of uploads."""
    streams = _documents(spark, args.feed), _read_upload_stream(spark, args.uploads)
    _run_streaming_job(intake.CollectionMatch(*streams, Folder(spark, args.work)), args)


def _documents(spark: SparkSession, source: Store) -> DataFrame:
    return source.read_stream(spark, schemas.FLAT_DOCUMENTS)


def _read_upload_stream(spark: SparkSession, source: Store) -> DataFrame:
    return source.read_stream(spark, schemas.NESTED_DOCUMENTS)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    with temporary_settings(job.folder.spark, ROCKSDB_STATE_CONFIG):
        if args.finish:
            job.finish()
        elif args.every is None:
            job.catch_up()
        else:
            job.run(processingTime=args.every)
