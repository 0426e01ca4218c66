"""Base classes and helpers for streaming jobs: table and checkpoint locations, and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgrid.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    seconds_between,
)
from fleetgrid.operators.fixes import select_rejected_fixes
from fleetgrid.session import temporary_settings
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.loads import AppendTable, UpsertTable

# A point is on time if it arrives at most this long after its GPS timestamp.
MAX_LATENESS_SECONDS = SECONDS_PER_HOUR

# Load ID for the rows still buffered when a job's feed ends. It sorts after all batch IDs.
FINAL_LOAD_ID = 2**31 - 1

# Spark's initial watermark is the Unix epoch, and rows at or before it count as late. Event times are therefore
# shifted forward by a whole number of days: about 2000 years, which covers every date from year 1 onward.
_EVENT_TIME_OFFSET_MICROS = 730_500 * SECONDS_PER_DAY * MICROS_PER_SECOND

# Session settings that keep the state of a large fleet off the executor heap. A job keeps the state store
# provider it was first started with.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A group of streaming queries whose tables and checkpoints share one folder.

    A job recreated with the same folder and feed resumes from its checkpoints without losing
    or duplicating output.
    """

    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output so far."""

    def finish(self) -> None:
        """Process the remaining input of a feed that has ended permanently, then flush any buffered rows.

        The job cannot be resumed afterwards, but an interrupted call is safe to retry.
        """
        if not (self.folder / "finished").exists():
            self.catch_up()
            (self.folder / "finished").create()
        self._flush()

    def start(self, **trigger_kwargs: Any) -> list[StreamingQuery]:
        """Start the queries, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        if (self.folder / "finished").exists():
            raise RuntimeError(
                f"the job in {self.folder.path} has been finished and cannot be resumed"
            )
        return [
            self._start(name, writer.trigger(**trigger_kwargs))
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.run(availableNow=True)

    def run(self, **trigger_kwargs: Any) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        await_all(self.start(**trigger_kwargs))

    def _flush(self) -> None:
        """Write out any rows buffered for later input. Must be idempotent."""

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        with temporary_settings(self.folder.spark, self.settings):
            return writer.option(
                "checkpointLocation", f"{self.folder.path}/checkpoints/{name}"
            ).start()

    def _appending_files(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder.path}/{name}"
        )

    def _read_files(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.folder.spark.read.schema(template_df.schema).parquet(
            f"{self.folder.path}/{name}"
        )


class WatermarkedStreamJob(StreamJob):
    """A job that processes on-time points and routes all others to the ``not_on_time`` table.

    The feed is ordered by arrival time, so no on-time point lags the latest one by more than the allowed
    lateness. A slightly longer watermark delay bounds the state without dropping any points, and device
    clocks that run ahead cannot advance the watermark.
    """

    def __init__(self, timed_points_df: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self._set_aside = select_rejected_fixes(
            timed_points_df, _timing_rejection_reason()
        )
        watermark_delay = f"{MAX_LATENESS_SECONDS + 1} seconds"
        self.on_time = with_event_time(
            timed_points_df.filter(isnull(_timing_rejection_reason())),
            "gps_time",
            watermark_delay,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"not_on_time": self._appending_files("not_on_time", self._set_aside)}

    def read_set_aside(self) -> DataFrame:
        """Return the points that were not on time, with the reason 'no_arrival', 'ahead' or 'late'."""
        return self._read_files("not_on_time", self._set_aside)


def await_all(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate or one fails, then stop any that are still running."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def with_event_time(
    df: DataFrame, timestamp_col: str, watermark_delay: str
) -> DataFrame:
    """Add ``event_time``, a shifted copy of ``timestamp_col``, and set a watermark of ``watermark_delay`` on it."""
    shifted_time = timestamp_micros(
        unix_micros(timestamp_col) + _EVENT_TIME_OFFSET_MICROS
    )
    return df.withColumn("event_time", shifted_time).withWatermark(
        "event_time", watermark_delay
    )


def unshift_event_time(event_time: Column | str) -> Column:
    """Convert a shifted event time back to the original timestamp."""
    return timestamp_micros(unix_micros(event_time) - _EVENT_TIME_OFFSET_MICROS)


def create_upsert_writer(
    df: DataFrame,
    table: UpsertTable,
    get_changes: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
) -> DataStreamWriter:
    """Return a writer that upserts ``get_changes(batch_df, batch_id)`` for each batch.

    By default the batch itself is upserted, since a streaming aggregation emits only its changed rows.
    """
    upsert = _make_idempotent(
        table.has,
        lambda batch_id, batch_df: table.upsert(
            batch_id, get_changes(batch_df, batch_id)
        ),
    )
    return df.writeStream.outputMode("update").foreachBatch(upsert)


def create_append_writer(df: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Return a writer that appends each batch as one load."""
    return df.writeStream.foreachBatch(_make_idempotent(table.has, table.append))


def _make_idempotent(
    is_committed: Callable[[int], bool], write: Callable[[int, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # The batch was written just before a restart. It must still be executed, or its state would not be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_id, batch_df)

    return write_batch


def _timing_rejection_reason() -> Column:
    delay = seconds_between("gps_time", "received_at")
    return (
        when(isnull("received_at"), "no_arrival")
        .when(delay < 0, "ahead")
        .when(delay > MAX_LATENESS_SECONDS, "late")
    )
