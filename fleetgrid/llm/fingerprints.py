"""Fingerprints a text with a homomorphic hash of its multiset of paragraphs (Bellare and Micciancio, 1997).

A paragraph is a non-blank line with surrounding ASCII whitespace stripped. SHAKE-128 expands it into a vector
of 128 signed 16-bit integers, and a fingerprint is the sum of these vectors modulo 2^32. Fingerprints are therefore
order-independent and can be updated incrementally by adding or subtracting vectors. Since the vectors of
different paragraphs are nearly orthogonal, two fingerprints also estimate the paragraph overlap of their texts.
"""

import hashlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from fleetgrid.llm.corpus import declared

_FINGERPRINT_DIM = 128
_FINGERPRINT_DTYPE = np.dtype("<i4")
_PARAGRAPH_HASH_DTYPE = np.dtype("<i2")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the 512-byte :func:`fingerprint` of the full, untruncated text for each input row.

    Null, empty and blank texts have an all-zero fingerprint. Every occurrence of a paragraph counts. Rows are
    processed independently, so null ids and duplicate rows are preserved. Extra columns are ignored, and empty
    input produces an empty result.
    """
    return declared(documents).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. Texts with the same paragraphs in any order have equal fingerprints."""
    return update_fingerprint(lit(None).cast("binary"), deleted=lit(""), inserted=text)


def update_fingerprint(
    old_fingerprint: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Incrementally update a fingerprint from ``deleted`` and ``inserted`` paragraphs, without the full text.

    Paragraphs present in both cancel out before hashing. Null is treated as no paragraphs.
    """

    def apply_changes(
        fingerprints: pa.Array, deletions: pa.Array, insertions: pa.Array
    ) -> pa.Array:
        vectors = _decode_fingerprints(fingerprints).copy()
        for vector, deleted_text, inserted_text in zip(vectors, deletions, insertions):
            count_deltas = _count_paragraphs(inserted_text)
            count_deltas.subtract(_count_paragraphs(deleted_text))
            _accumulate_paragraph_hashes(vector, count_deltas)
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())

    return arrow_udf(apply_changes, "binary")(old_fingerprint, deleted, inserted)


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Tanimoto coefficient of two fingerprints, from 0 to 1; it is 1 only if they are equal.

    It estimates the Jaccard similarity of the two sets of paragraphs, with a standard error of about 0.05.
    """

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = _decode_fingerprints(left_batch).astype(float)
        b = _decode_fingerprints(right_batch).astype(float)
        dot_product = np.maximum((a * b).sum(axis=1), 0)
        squared_dist = ((a - b) ** 2).sum(axis=1)
        return pa.array(
            np.divide(
                dot_product,
                dot_product + squared_dist,
                out=np.ones(len(a)),
                where=squared_dist > 0,
            )
        )

    return arrow_udf(compute_similarity, "double")(left, right)


def _count_paragraphs(text: pa.Scalar) -> Counter[bytes]:
    lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else []
    return Counter(filter(None, map(bytes.strip, lines)))


def _accumulate_paragraph_hashes(
    acc: np.ndarray, paragraph_counts: Mapping[bytes, int]
) -> None:
    for paragraph, count in paragraph_counts.items():
        if count:
            vector = np.frombuffer(
                hashlib.shake_128(paragraph).digest(
                    _FINGERPRINT_DIM * _PARAGRAPH_HASH_DTYPE.itemsize
                ),
                _PARAGRAPH_HASH_DTYPE,
            )
            acc += vector if count == 1 else vector * _FINGERPRINT_DTYPE.type(count)


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(
        bytes(_FINGERPRINT_DIM * _FINGERPRINT_DTYPE.itemsize)
    )
    return np.frombuffer(b"".join(filled.to_pylist()), _FINGERPRINT_DTYPE).reshape(
        len(fingerprints), _FINGERPRINT_DIM
    )
