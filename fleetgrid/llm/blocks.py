"""Materialises a corpus once in bucketed blocks, so results can be joined back without shuffling document text."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull
from pyspark.sql.types import DataType, StructType

from fleetgrid.llm.arrays import slice_batches
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import ScratchFolder

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Blocks:
    """A table of ``text`` rows bucketed by ``block``, where ``place`` is a row's index within its block.

    Block size is bounded by a byte limit plus one document, regardless of ids or content. The table is stored
    in the shared scratch folder, so a task retried after executor loss reads the same blocks.
    """

    frame: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Split ``df`` into blocks and write them to a bucketed table without a shuffle."""

        def assign_block_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, batch in enumerate(
                slice_batches(batches, size=block_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                with_block_id = batch.append_column(
                    "block", pa.array(np.full(len(batch), block_id))
                )
                yield with_block_id.append_column(
                    "place", pa.array(np.arange(len(batch)))
                )

        schema = StructType(
            [*df.schema, *DataType.fromDDL("block bigint, place bigint")]
        )
        bucketed_df = _bucketed(
            df.mapInArrow(assign_block_ids, schema).withColumn(
                "bytes", octet_length("text")
            ),
            "block",
        )
        return cls(
            bucketed_df.drop("bytes"),
            bucketed_df.select(zeroifnull(F.sum("bytes"))).first()[0],
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, with its rows sorted by ``place``."""
        return self.frame.groupBy("block").applyInArrow(
            lambda block: func(block.sort_by("place")), schema
        )

    def deliver(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`map`, but cogroup with ``other_df`` on ``block`` and also pass its matching rows to ``func``."""
        cogrouped = self.frame.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block.sort_by("place"), other_rows), schema
        )


def block_id_column(block: pa.Table, length: int) -> pa.Array:
    """Return an array of the block's id repeated ``length`` times."""
    return pa.repeat(block["block"][0], length)


def _bucketed(df: DataFrame, bucket_column: str) -> DataFrame:
    """Write ``df`` as a bucketed table and read it back.

    Bucketing requires a catalog table. Dropping it leaves the data files in place, so the DataFrame remains valid.
    """
    spark = df.sparkSession
    table_name = f"fleetgrid_blocks_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.format("parquet").bucketBy(num_buckets, bucket_column)
    writer.options(
        path=ScratchFolder(spark, "blocks").path, compression="zstd"
    ).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
