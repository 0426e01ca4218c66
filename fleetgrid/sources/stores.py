"""Read and write document collections and tables through any Spark data source."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, conv, left, lit, right, when
from pyspark.sql.types import DataType

from fleetgrid.schemas import DOCUMENT_STORE_ID, DOCUMENT_STORE_FIELD_NAMES
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.scratch import ScratchFolder, stage

_COLUMNAR_FILE_FORMATS = ("parquet", "orc")
_FILE_FORMATS = (*_COLUMNAR_FILE_FORMATS, "avro", "csv", "json", "text")
_TABLE_FORMATS = (*_COLUMNAR_FILE_FORMATS, "avro", "delta", "iceberg", "jdbc")

# Raise the parser limits; otherwise Spark reads valid documents with long strings, long numbers or deep nesting as nulls.
_JSON_LIMITS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)


@dataclass(frozen=True)
class Store:
    """A data source format and the options that identify one collection in it.

    Options are set per store rather than per session, so one job can use several databases. They
    may contain credentials and are therefore excluded from the ``repr``. ``spelling`` maps declared
    field names to their names in a case-sensitive source. ``object_id`` names the field used to
    derive ``doc_id`` for documents that lack one.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    spelling: Mapping[str, str] = field(default_factory=dict, repr=False)
    object_id: str | None = None

    @classmethod
    def parquet(cls, path: str) -> "Store":
        """Create a store for a Parquet file or directory."""
        return cls("parquet", {"path": str(path)})

    @classmethod
    def documents(cls, format: str, options: Mapping[str, str]) -> "Store":
        """Create a store for a document collection or its JSON export, mapping its capitalized field names.

        Table formats such as Parquet already use the declared names and need no mapping.
        """
        if format in _TABLE_FORMATS:
            return cls(format, options)
        return cls(format, options, DOCUMENT_STORE_FIELD_NAMES, DOCUMENT_STORE_ID)

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, format: str = "parquet"
    ) -> "Store":
        """Create a store for a new scratch table under the checkpoint directory."""
        return cls(format, {"path": ScratchFolder(spark, label).path})

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the collection with an explicit schema; missing fields are null and extra fields are ignored."""
        return self._load(spark.read, schema)

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the documents added to the collection as a streaming DataFrame."""
        return self._load(spark.readStream, schema)

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame read from this store for a job that scans it several times.

        A live database can change between scans and row-based formats are slow to reparse, so their
        data is staged once. Columnar files are cheaper to rescan than to copy.
        """
        return df if self.format in _COLUMNAR_FILE_FORMATS else stage(df).frame

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the collection with ``df`` and return its new contents.

        An overwrite clears the collection first, so ``df`` is staged beforehand unless the target is a new directory.
        A failure while computing ``df`` thus leaves the existing data intact, and ``df`` may read from the target.
        """
        spark = df.sparkSession
        is_new_path = (
            self.format in _FILE_FORMATS
            and not Folder(spark, self.options["path"]).exists()
        )
        staged = None if is_new_path else stage(df)
        (df if is_new_path else staged.frame).write.format(self.format).options(
            **self.options
        ).mode("overwrite").save()
        if staged is not None:
            staged.discard()
        return self._addressed(spark.read).schema(df.schema).load()

    def _addressed(self, reader):
        defaults = _JSON_LIMITS if self.format == "json" else {}
        return reader.format(self.format).options(**defaults).options(**self.options)

    def _load(self, reader, schema: str) -> DataFrame:
        target_schema = DataType.fromDDL(schema)
        has_object_ids = self.object_id is not None and "doc_id" in target_schema.names
        source_schema = re.sub(
            r"\w+", lambda match: self.spelling.get(match[0], match[0]), schema
        )
        source_schema += f", {self.object_id} string" if has_object_ids else ""
        df = self._addressed(reader).schema(source_schema).load()
        if source_schema == schema:
            return df
        columns = {
            target_field.name: df[index].cast(target_field.dataType)
            for index, target_field in enumerate(target_schema)
        }
        if has_object_ids:
            columns["doc_id"] = coalesce(
                columns["doc_id"], _object_id_to_doc_id(col(self.object_id))
            )
        return df.select(*[column.alias(name) for name, column in columns.items()])


def _object_id_to_doc_id(object_id: Column) -> Column:
    """Convert an ID to bigint: integers as is, 24-digit hex ObjectIds via their increasing timestamp and counter."""
    timestamp_and_counter = concat(left(object_id, lit(8)), right(object_id, lit(7)))
    digits = when(
        object_id.rlike(r"\A\p{XDigit}{24}\z"), conv(timestamp_and_counter, 16, 10)
    ).otherwise(object_id)
    return digits.try_cast("bigint")
