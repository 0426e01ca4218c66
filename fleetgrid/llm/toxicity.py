"""Scores document toxicity using cumulative-link ordinal regression on word and stem counts."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    log,
    make_valid_utf8,
    when,
    zeroifnull,
)

from fleetgrid.llm.arrays import Texts, ragged_indices, slice_batches
from fleetgrid.llm.corpus import (
    TABLE_SCHEMAS,
    deterministic_sample,
    declared,
    replace_invalid_utf8,
    spread,
)
from fleetgrid.llm.ordinal import OrdinalModel, CooMatrix
from fleetgrid.sources.scratch import stage

# Words are runs of letters, digits and combining marks in any script; stems are fixed-length byte prefixes.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]+"
_WORD_BYTE_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_STEM_BYTES = (4, 5)

# A term is selected if the p-value of its association with the grades is below exp(-_MIN_EVIDENCE).
_MIN_EVIDENCE = 5.0

# A term counts as abusive if at least this fraction of the examples containing it are flagged.
_ABUSE_PRECISION = 0.9

_SCORE_SCHEMA = "severity double, grade int"


@dataclass(frozen=True)
class Examples:
    """Labelled training data: ``grades`` and ``counts`` of the selected ``terms``, plus a final word count column."""

    terms: np.ndarray
    counts: CooMatrix
    grades: np.ndarray

    @classmethod
    def sample(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_terms: int = 1024,
    ) -> "Examples":
        """Sample up to ``max_documents`` documents with an integer ``grade`` in ``labels`` and count their terms.

        Spark selects the ``max_terms`` terms most strongly associated with higher grades, so the driver only collects
        a sparse matrix of at most ``max_documents`` by ``max_terms`` counts. Labels with a null id or grade are
        skipped, and an id with several grades takes the highest.
        """
        sampled_labels_df = deterministic_sample(
            declared(labels, "doc_id bigint, grade int").dropna(),
            "doc_id",
            max_documents,
        )
        labelled_df = replace_invalid_utf8(
            declared(documents).join(broadcast(sampled_labels_df), "doc_id")
        )
        sample = stage(
            labelled_df.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        )
        try:
            ids, grades = (
                column.to_numpy()
                for column in sample.frame.drop("text").toArrow().sort_by("doc_id")
            )
            terms = _select_predictive_terms(sample.frame, grades, max_terms)
            entries = sample.frame.mapInArrow(
                partial(_vectorise_batches, terms), "doc_id bigint, term int, count int"
            ).toArrow()
        finally:
            sample.discard()
        doc_ids, columns, counts = (
            c.to_numpy()
            for c in entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
        )
        return cls(
            terms,
            CooMatrix(
                np.searchsorted(ids, doc_ids),
                columns,
                counts,
                (len(ids), len(terms) + 1),
            ),
            grades,
        )

    def graded_by_amount(self) -> "Examples":
        """Convert binary labels into grades 0 (clean), 1 (mild) and 2 (severe).

        A flagged document is severe if its count of abusive terms exceeds the median for flagged documents.
        """
        is_flagged = self.grades > 0
        if not is_flagged.any():
            return self
        presence = replace(self.counts, values=np.minimum(self.counts.values, 1))
        precision = presence.transposed_times(is_flagged) / (
            presence.transposed_times(np.ones(len(is_flagged))) + 1
        )
        abuse_counts = self.counts.times(
            np.append(precision[:-1] >= _ABUSE_PRECISION, False)
        )
        return replace(
            self,
            grades=is_flagged
            * np.where(abuse_counts > np.median(abuse_counts[is_flagged]), 2, 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression on log-scaled term counts and total word count."""

    terms: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(cls, examples: Examples, penalty: float = 0.3) -> "ToxicityModel":
        """Fit one threshold per pair of adjacent grades and one weight per term, shared across all grades."""
        return cls(
            examples.terms,
            OrdinalModel.fit(
                _log_scale_counts(examples.counts), examples.grades, penalty
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``severity`` (expected grade) and most probable ``grade``."""
        terms = self.terms
        regression = self.regression
        grades = self.regression.grades.astype(np.int32)

        def score_batch(texts: pa.Array) -> pa.Array:
            matrices = (
                _build_term_matrix(terms, batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            )
            probs = np.concatenate(
                [
                    regression.probabilities(_log_scale_counts(matrix))
                    for matrix in matrices
                ]
            )
            return pa.StructArray.from_arrays(
                [probs @ grades, grades[probs.argmax(axis=1)]], ["severity", "grade"]
            )

        return arrow_udf(score_batch, _SCORE_SCHEMA)(make_valid_utf8(text))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``severity``, ``grade`` and ``toxic`` (severity at least ``threshold``) for each input row.

    Null and empty texts are scored as having no words, and long texts are not truncated. Rows are scored
    independently, so null ids and duplicate rows pass through. Ties go to the lower grade. Other columns are
    ignored, and empty input returns no rows. A model fitted without toxic examples returns severity 0.
    Invalid UTF-8 bytes are read as U+FFFD.
    """
    scored_df = spread(declared(documents)).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored_df.select(
        "doc_id", "score.*", (col("score.severity") >= threshold).alias("toxic")
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_toxicity` does not flag as toxic, in the ``documents`` table schema."""
    return declared(documents, TABLE_SCHEMAS["documents"]).where(
        model.score("text").severity < threshold
    )


def _select_predictive_terms(
    sample_df: DataFrame, grades: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select the terms significantly overrepresented in documents above the lowest grade, using the Chernoff bound."""
    if len(set(grades)) < 2:
        return np.empty(0, np.int64)
    flagged_df = spread(sample_df).withColumn(
        "is_raised", col("grade") > int(grades.min())
    )
    doc_freq_df = flagged_df.mapInArrow(
        _count_document_frequencies, "term bigint, documents bigint, raised bigint"
    )
    term_rate = F.sum("raised") / F.sum("documents")
    base_rate = float(np.mean(grades > grades.min()))
    kl_divergence = sum(
        zeroifnull(p * log(p / q))
        for p, q in [(term_rate, base_rate), (1 - term_rate, 1 - base_rate)]
    )
    scored_df = doc_freq_df.groupBy("term").agg(
        when(term_rate > base_rate, F.sum("documents") * kl_divergence).alias(
            "evidence"
        )
    )
    top_terms_df = (
        scored_df.where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem, and the word count of each row."""
    texts = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(column), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    words = texts.words(_WORD_BYTE_MASK)
    word_rows = ragged_indices(words.counts)[0]
    rows = [word_rows]
    hashes = [texts.hashes(words.starts, words.ends)]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(word_rows[long_words])
        hashes.append(
            texts.hashes(words.starts[long_words], words.starts[long_words] + length)
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), words.counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, hashes, _ = _hash_terms(batch["text"])
        term_ids, terms = pd.factorize(hashes)
        term_ids, rows = np.divmod(pd.unique(term_ids * len(batch) + rows), len(batch))
        positive_counts = np.bincount(
            term_ids[batch["is_raised"].to_numpy(zero_copy_only=False)[rows]],
            minlength=len(terms),
        )
        yield pa.record_batch(
            {
                "term": terms,
                "documents": np.bincount(term_ids),
                "raised": positive_counts,
            }
        )


def _build_term_matrix(terms: np.ndarray, texts: pa.Array) -> CooMatrix:
    rows, hashes, word_counts = _hash_terms(texts)
    columns = pd.Index(terms).get_indexer(hashes)
    width = len(terms) + 1
    flat_indices, counts = np.unique(
        rows[columns >= 0] * width + columns[columns >= 0], return_counts=True
    )
    flat_indices = np.append(flat_indices, np.arange(len(texts)) * width + len(terms))
    return CooMatrix(
        *np.divmod(flat_indices, width),
        np.append(counts, word_counts),
        (len(texts), width),
    )


def _vectorise_batches(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = _build_term_matrix(terms, batch["text"])
        entries = {
            "term": counts.columns.astype(np.int32),
            "count": counts.values.astype(np.int32),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"].take(counts.rows), **entries})


def _log_scale_counts(counts: CooMatrix) -> CooMatrix:
    return replace(counts, values=np.log1p(counts.values))
