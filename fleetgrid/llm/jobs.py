"""Jobs that run each corpus operator with its default parameters on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fleetgrid.llm.corpus import read_table
from fleetgrid.llm.decontamination import find_benchmark_matches
from fleetgrid.llm.fingerprints import fingerprint_documents
from fleetgrid.llm.html_extraction import (
    TokenWeights,
    extract_main_text,
    label_by_markup,
)
from fleetgrid.llm.jaccard_join import similarity_classes
from fleetgrid.llm.line_dedup import remove_repeated_chunks
from fleetgrid.llm.secret_scan import (
    FORMAT_KIND,
    RULES,
    extract_credentials,
    infer_formats,
    scan_secrets,
)
from fleetgrid.llm.sentence_pieces import encode, load_lattice
from fleetgrid.llm.substring_dedup import remove_repeated_passages
from fleetgrid.llm.suffix_array_dedup import remove_repeated_bytes
from fleetgrid.llm.toxicity import Examples, ToxicityModel, score_toxicity

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model with the grades clean, mild and severe from the binary toxicity flags in the ``labels`` table."""
    labels_df = read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    return ToxicityModel.fit(
        Examples.sample(
            read_table(spark, data_dir, "documents"), labels_df
        ).graded_by_amount()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, most probable grade and toxicity flag."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks from each document, keeping the first occurrence in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, one row per document and item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(documents, benchmark).drop("text_hash")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode(read_table(spark, data_dir, "documents"), load_lattice())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on the pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, TokenWeights.fit(label_by_markup(pages)))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings duplicated from earlier documents, and hash the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    normalised_text = trim(regexp_replace("kept", _IRREGULAR_WHITESPACE_PATTERN, " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of findings from the fixed rules, plus the spans of all findings."""
    documents = read_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        documents, infer_formats(extract_credentials(documents), documents)
    )
    count_columns = [
        expr(f"bigint(size(filter(findings, f -> f.kind = '{r.kind}'))) AS n_{r.kind}")
        for r in RULES
    ]
    rule_findings = F.filter("findings", lambda finding: finding.kind != FORMAT_KIND)
    digest = sha2(_format_findings(rule_findings), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id",
        *count_columns,
        digest,
        _format_findings(col("findings")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multiset hash of each document's paragraphs."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near-duplicates and its number of similar documents."""
    return similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


JOBS = (
    toxicity_scores,
    line_chunk_dedup,
    benchmark_matches,
    piece_ids,
    page_texts,
    repeated_bytes_report,
    repeated_passages_report,
    secrets_report,
    document_fingerprints,
    similar_documents,
)


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        ),
        ",",
    )
