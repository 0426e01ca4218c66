"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity for the texts within a single task."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetgrid.llm.arrays import (
    Texts,
    mix64,
    counts_to_offsets,
    ragged_indices,
    rolling_hashes,
)

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a MinHash signature of ``bands * rows`` values. Texts are candidates if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still reach ``recall`` at ``threshold``, minimising false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngram_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one hash per band for each non-empty list of n-gram hashes. Each band uses a different seed."""
        values = ngram_hashes.astype(np.uint32) | np.uint32(1)
        offsets = counts_to_offsets(counts)[:-1]
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        hashes = np.tile(
            mix64(np.arange(self.bands, dtype=np.uint64)), (len(counts), 1)
        )
        for row in multipliers.reshape(self.rows, self.bands):
            hashes = mix64(
                hashes
                + np.column_stack(
                    [
                        np.minimum.reduceat(values * multiplier, offsets)
                        for multiplier in row
                    ]
                )
            )
        return hashes.view(np.int64)


def hash_ngrams(
    column: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams in a text column, and the n-gram count per text.

    A text with fewer than ``n`` words yields a single n-gram, unless it has no words at all.
    """
    texts = Texts.of(column)
    words = texts.words()
    ngram_counts = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
    offsets = counts_to_offsets(np.maximum(words.counts, n))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    text_indices, positions = ragged_indices(words.counts)
    padded_hashes[offsets[text_indices] + positions] = texts.hashes(
        words.starts, words.ends
    )
    text_indices, positions = ragged_indices(ngram_counts)
    return (
        rolling_hashes(padded_hashes, n)[offsets[text_indices] + positions],
        ngram_counts,
    )


def jaccard_matrix(
    ngram_hashes: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarities between the n-gram sets of the texts indexed by ``left`` and ``right``.

    Intersection sizes are computed by multiplying binary incidence matrices over the n-grams shared by multiple
    texts, one block of columns at a time. Entries that compare a text with itself are not meaningful.
    """
    num_texts = len(counts)
    ngram_ids, text_indices = np.divmod(
        pd.unique(
            pd.factorize(ngram_hashes)[0] * num_texts + ragged_indices(counts)[0]
        ),
        num_texts,
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = np.bincount(ngram_ids) > 1
    text_indices = text_indices[is_shared[ngram_ids]]
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    block_width = max(1, min(_MAX_MATRIX_CELLS // num_texts, is_shared.sum()))
    block_ids, columns = np.divmod(columns, block_width)
    intersections = np.zeros((len(left), len(right)))
    for block_id in range(math.ceil(is_shared.sum() / block_width)):
        incidence = np.zeros((num_texts, block_width), np.float32)
        incidence[
            text_indices[block_ids == block_id], columns[block_ids == block_id]
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
