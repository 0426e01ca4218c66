"""Test helpers for building tables, querying them with SQL and comparing results regardless of row order."""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fleetgrid.plans.common_sql import FLAT_POINTS
from fleetgrid.sources.tables import TABLE_SCHEMAS

# Floating-point sums and trigonometric results, whose last digits depend on evaluation order.
INEXACT_COLUMNS = frozenset(
    "share top_share entropy_bits z_score shift km km_before km_after mean_seconds median_kmh score cosine".split()
)

# Spark formats magnitudes below 0.001 in its own scientific notation; the parsed value must still match exactly.
_SCIENTIFIC_NOTATION_PATTERN = re.compile(r"\d\.\d+E-\d+")


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 00:00 UTC on Monday, 3 March 2025."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def make_flat_document(doc_id, device, lon, lat, seconds=0, delay=0, speed=0.0) -> dict:
    """Build a flat document with event time ``at(seconds)``, received ``delay`` seconds later."""
    return {
        "doc_id": doc_id,
        "devicecode": device,
        "gps": {"coordinates": [lon, lat]},
        "gps_time": at(seconds),
        "speed_kmh": speed,
        "received_at": at(seconds + delay),
    }


def make_nested_document(doc_id, device, positions) -> dict:
    """Build a nested document with one entry per position."""
    entries = [
        {"gps": {"coordinates": list(position)}, "gps_time": at(0)}
        for position in positions
    ]
    return {
        "doc_id": doc_id,
        "devicecode": device,
        "data": entries,
        "received_at": at(0),
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, for checking that it was not modified."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job and return its sorted rows and the total size in bytes of the shuffle files it wrote."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for folder in local_dirs
            for path in Path(folder).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    rows = to_sorted_rows(job())
    shuffle_bytes = 0
    for path in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return rows, shuffle_bytes


def read_sorted_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all part files in a folder."""
    return sorted(
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    )


def write_text_folder(folder: Path, *lines: str) -> str:
    """Write the lines to a single part file in a new folder and return the folder path."""
    folder.mkdir(parents=True)
    (folder / "part-0").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


@contextmanager
def stopped_while_writing(folder: str) -> Iterator[None]:
    """Expect a Parquet write to the named folder and interrupt it, leaving the data files uncommitted."""
    original_write = DataFrameWriter.parquet

    def write_and_interrupt(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if f"/{folder}/" in f"{path}/":
            Path(path, "_SUCCESS").unlink(missing_ok=True)
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_and_interrupt)
        yield


def to_arrow_table(rows: list, schema: str) -> pa.Table:
    """Convert tuples or dicts to an Arrow table with the given Spark DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(to_arrow_table(rows, schema), DataType.fromDDL(schema))


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table to the folder as Parquet; tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def query_points(data_dir: str, query: str, points: str = FLAT_POINTS) -> pd.DataFrame:
    """Run a DuckDB query that can reference the ``points``, ``map_points`` and ``track_points`` CTEs."""
    return connect_duckdb(data_dir).sql(f"WITH {points} FROM ({query})").df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with timestamps in UTC."""
    return df.toArrow().to_pandas(date_as_object=False)


def haversine_metres(lon_a, lat_a, lon_b, lat_b):
    """Return the haversine distance in metres, for scalars or arrays."""
    lon_a, lat_a, lon_b, lat_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))


def find_connected_components(nodes, edges) -> list[list]:
    """Find connected components by depth-first search and return each as a sorted list."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    components = []
    while neighbours:
        members, stack = [], [next(iter(neighbours))]
        while stack:
            if (node := stack.pop()) in neighbours:
                members.append(node)
                stack += neighbours.pop(node)
        components.append(sorted(members))
    return sorted(components)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, converting arrays and structs to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert the same columns and multiset of rows; doubles must match exactly except in ``INEXACT_COLUMNS``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            if name == "blocks":
                a = _SCIENTIFIC_NOTATION_PATTERN.sub(
                    lambda match: repr(float(match[0])), a
                )
            is_inexact = name in INEXACT_COLUMNS and a is not None and b is not None
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if is_inexact
                else a == b
            )
            assert is_equal, f"{name} differs: {actual_row} instead of {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if value is None:
        return (0,)
    return 1, [_sort_key(item) for item in value] if isinstance(value, tuple) else value
