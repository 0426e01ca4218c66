"""Replay stored collections unchanged through the streaming jobs, for backfills and backtests."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from fleetgrid.session import get_shuffle_partitions, temporary_settings
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.scratch import ScratchFolder
from fleetgrid.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob

_MAX_OPEN_FILES = 4


def replay(
    job_factory: Callable[..., StreamJob],
    collections: Sequence[DataFrame],
    order: str,
    num_batches: int = 3,
) -> DataFrame:
    """Feed the collections to a job in ``num_batches`` batches of ascending ``order`` and return its final output.

    ``job_factory`` takes one stream per collection, followed by the job's folder. The job processes each
    batch, stops, and is recreated from its checkpoints for the next one.
    """
    spark = collections[0].sparkSession
    feeds_folder = ScratchFolder(spark, "feeds")
    job_folder = ScratchFolder(spark, "job")
    sort_key = col(order).cast("double")
    sort_keys_df = reduce(
        DataFrame.union, [df.select(sort_key.alias(order)) for df in collections]
    )
    quantiles = percentile_approx(
        order, [i / num_batches for i in range(1, num_batches + 1)], 100
    )
    boundaries = sort_keys_df.select(quantiles).first()[0]
    batch_id_col = sum(
        (when(sort_key > boundary, 1).otherwise(0) for boundary in boundaries or []),
        lit(0),
    )
    # Keeping one file writer open per batch avoids sorting the documents for the partitioned write.
    with temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        queues = [
            _DeliveryQueue(df, batch_id_col, feeds_folder / str(i))
            for i, df in enumerate(collections)
        ]

    with temporary_settings(spark, _get_replay_config(spark)):
        for batch_id in range(num_batches):
            job = job_factory(
                *[queue.deliver(batch_id) for queue in queues], job_folder
            )
            if batch_id < num_batches - 1:
                job.catch_up()
        job.finish()
    feeds_folder.remove()
    return job.read()


def _get_replay_config(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state in RocksDB, as the live commands do, with at most one partition per core."""
    return ROCKSDB_STATE_CONFIG | {
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        ),
        # More input follows immediately, so no-data batches that only advance the watermark would be wasted.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


class _DeliveryQueue:
    """Stages a collection as partitioned batches and moves them one at a time into a stream's source folder."""

    def __init__(
        self, documents: DataFrame, batch_id_col: Column, folder: Folder
    ) -> None:
        self._documents = documents
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        documents.withColumn("delivery", batch_id_col).write.partitionBy(
            "delivery"
        ).parquet(self._waiting.path)
        self._inbox.create()

    def deliver(self, batch_id: int) -> DataFrame:
        """Move one batch into the source folder and return a stream over all batches delivered so far."""
        staged_folder = self._waiting / f"delivery={batch_id}"
        target_folder = self._inbox / str(batch_id)
        if staged_folder.exists():
            staged_folder.move_to(target_folder)
        else:
            self._documents.limit(0).write.parquet(target_folder.path)
        reader = self._inbox.spark.readStream.schema(self._documents.schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)
