"""Removes byte substrings that already occur in an earlier document, using suffix arrays."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgrid.llm.arrays import Texts, ragged_indices, run_start_mask
from fleetgrid.llm.blocks import BLOCK_BYTES
from fleetgrid.llm.deep_shallow import rank_suffixes
from fleetgrid.llm.segments import ByteUnits, SegmentedCorpus, WindowConfig

# Shorter anchors produce fewer segments, but more of them match by chance.
_ANCHOR_LENGTH_RATIO = 0.4


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_segments: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Candidate suffixes are partitioned into buckets of at most ``bucket_segments`` segments, so that suffixes with the
    same first ``min_bytes`` bytes share a bucket (see ``segments``). Each task builds the suffix array of its buckets
    by deep-shallow sorting. In a run of suffixes with that common prefix, all those outside the earliest document are
    duplicates. Matches are detected on the original input, before any removal, and never cross document boundaries.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may begin or end inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null ``doc_id`` are
    never matched, and rows with the same id are not deduplicated against each other. Each text is processed whole, in
    memory proportional to its length. Other columns are ignored, and empty input returns no rows.
    """
    windows = WindowConfig(
        ByteUnits,
        min_bytes,
        math.ceil(_ANCHOR_LENGTH_RATIO * min_bytes),
        bucket_segments,
    )
    corpus = SegmentedCorpus.of(documents, windows, block_bytes)
    bucketed_df = (
        corpus.segments().withColumnRenamed("anchor", "group").drop("anchor_at")
    )
    return corpus.without_repeats(
        bucketed_df, partial(_find_repeated_spans, min_bytes)
    ).withColumnRenamed("n_units", "n_bytes")


def _find_repeated_spans(
    min_bytes: int, segments: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's repeated byte range. Its windows all overlap at the anchor, so one range is enough."""
    texts = Texts.of(segments["text"])
    lengths = texts.ends - texts.starts
    segment_ids, offsets = ragged_indices(lengths - min_bytes + 1)
    buckets = np.cumsum(run_start_mask(segments["group"].to_numpy())) - 1
    ranks = rank_suffixes(
        texts.data, texts.starts[segment_ids] + offsets, buckets[segment_ids], min_bytes
    )

    doc_ids = segments["first_doc"].to_numpy()[segment_ids]
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    duplicates = np.flatnonzero(doc_ids > min_doc_ids[ranks])
    starts = lengths.copy()
    ends = np.zeros_like(lengths)
    np.minimum.at(starts, segment_ids[duplicates], offsets[duplicates])
    np.maximum.at(ends, segment_ids[duplicates], offsets[duplicates] + min_bytes)
    return starts, ends
