"""Corpus table schemas and DataFrame helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import DataType

TEXT_SCHEMA = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "documents": f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` and conform it to its declared schema."""
    return declared(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name]
    )


def declared(df: DataFrame, schema: str = TEXT_SCHEMA) -> DataFrame:
    """Select and cast the columns in ``schema``. Selecting by position avoids name conflicts with other columns."""
    target_schema = DataType.fromDDL(schema)
    if missing := [name for name in target_schema.names if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {missing}")
    positional_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return positional_df.select(
        *[
            positional_df[df.columns.index(field.name)]
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def replace_invalid_utf8(df: DataFrame, column: str = "text") -> DataFrame:
    """Replace invalid UTF-8 bytes in a string column with U+FFFD. Spark accepts them, but Python does not."""
    return df.withColumn(column, make_valid_utf8(column))


def document_join_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive text processing if there are too few input files to keep all cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < len(df.inputFiles()) < parallelism // 2
        else df
    )


def deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct values of ``key``, one row each. The result is independent of partitioning."""
    sampled_keys = df.select(key).dropna().distinct().orderBy(xxhash64(key)).limit(size)
    deduplicated = (
        df.join(broadcast(sampled_keys), key, "semi")
        .groupBy(key)
        .agg(F.max(struct("*")).alias("row"))
    )
    return deduplicated.select("row.*")
