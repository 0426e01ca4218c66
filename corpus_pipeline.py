"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the label and
benchmark tables. All but the last return the five columns of ``documents`` and drop any others. Null and empty
texts are treated as clean and pass every stage, as do nulls in the other columns. Long texts are not truncated, and
empty input yields empty output. Rows without ``doc_id`` are never treated as duplicates. Identical rows are kept or
dropped together until the near-duplicate stage, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetgrid.llm.corpus import TABLE_SCHEMAS, declared, read_table
from fleetgrid.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated_documents,
)
from fleetgrid.llm.jaccard_join import deduplicate_by_class, similarity_classes
from fleetgrid.llm.jobs import fit_toxicity_model
from fleetgrid.llm.line_dedup import remove_repeated_chunks
from fleetgrid.llm.sentence_pieces import encode, load_lattice
from fleetgrid.llm.toxicity import drop_toxic_documents
from fleetgrid.sources.scratch import stage_job


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled documents in ``sf_dir``."""
    return drop_toxic_documents(docs, fit_toxicity_model(spark, sf_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents that lose all their lines."""
    deduped_df = remove_repeated_chunks(docs, carry=["lang", "source", "n_chars"])
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return declared(
        filtered_df.withColumn("n_chars", n_chars), TABLE_SCHEMAS["documents"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return deduplicate_by_class(docs, similarity_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and check that its token ids decode back to the original text."""
    return encode(docs, load_lattice())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage_fn in STAGES:
        stage_output = stage_job(stage_fn, spark, docs, sf_dir)
        if previous_output is not None:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
