"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A staged table survives the loss of executors, cuts the lineage of iterative jobs, and has a
measured size, which decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fleetgrid.session import get_broadcast_threshold, is_local
from fleetgrid.sources.folders import ManagedFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_FIELD_BYTES = 8

# Spark compares its broadcast threshold with compressed file sizes, so allow uncompressed sizes this many times larger.
_TYPICAL_COMPRESSION_RATIO = 4


class ScratchFolder(ManagedFolder):
    """A new, uniquely named directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(
            spark, f"{_get_checkpoint_dir(spark)}/fleetgrid-{label}-{uuid.uuid4().hex}"
        )
        for scope in _active_scopes:
            scope.add(self)

    def remove(self) -> None:
        super().remove()
        for scope in _active_scopes:
            scope.discard(self)


_active_scopes: list[set[ScratchFolder]] = []


@contextmanager
def scratch_scope() -> Iterator[set[ScratchFolder]]:
    """Yield the set of scratch directories this process creates in the block, and delete those still in it on exit.

    A job's result DataFrame may read from these directories, so write it out inside the block.
    """
    _active_scopes.append(set())
    try:
        yield _active_scopes[-1]
    finally:
        for folder in _active_scopes.pop():
            folder.remove()


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    memory_bytes: int
    measures: dict[str, Any]
    folder: ScratchFolder

    @property
    def is_broadcastable(self) -> bool:
        """Whether the table is small enough to broadcast: up to 40 MiB uncompressed with Spark's default threshold."""
        return self.fits_in_memory(parts=1)

    def fits_in_memory(self, parts: int) -> bool:
        """Return whether each of ``parts`` equal partitions would be within the broadcast size limit."""
        return (
            self.memory_bytes
            <= parts
            * _TYPICAL_COMPRESSION_RATIO
            * get_broadcast_threshold(self.frame.sparkSession)
        )

    def discard(self) -> None:
        """Delete the staged files. Call this only when no pending query reads the table."""
        self.folder.remove()


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Materialize ``df`` in the checkpoint directory, computing the aggregate ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = ScratchFolder(spark, "stage")
    row_size_sql = " + ".join(
        _uncompressed_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    df.observe(
        observation,
        expr("count(*) AS _rows"),
        expr(f"sum({row_size_sql}) AS _bytes"),
        *[metric.alias(name) for name, metric in metrics.items()],
    ).write.parquet(folder.path)
    observed = observation.get
    staged_df = spark.read.schema(df.schema).parquet(folder.path)
    return StagedTable(
        staged_df,
        observed["_rows"],
        observed["_bytes"] or 0,
        {name: observed[name] for name in metrics},
        folder,
    )


def stage_job(job: Callable[..., DataFrame], *args: Any, **kwargs: Any) -> StagedTable:
    """Stage the result of a job and delete the intermediate scratch tables that it created."""
    with scratch_scope() as folders_to_delete:
        result = stage(job(*args, **kwargs))
        folders_to_delete.remove(result.folder)
    return result


def _uncompressed_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's uncompressed size, which file sizes greatly underestimate."""
    if isinstance(data_type, StringType | BinaryType):
        payload_size_sql = f"coalesce(octet_length({value_sql}), 0)"
    elif isinstance(data_type, StructType):
        payload_size_sql = " + ".join(
            _uncompressed_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size_sql = _uncompressed_size_sql("item", data_type.elementType)
        payload_size_sql = f"coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    else:
        payload_size_sql = "0"
    return f"{_FIELD_BYTES}L + {payload_size_sql}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgrid-"))
    return spark.sparkContext.getCheckpointDir()
