"""Substring deduplication: group candidate duplicate segments of a corpus and remove the repeated spans.

A *window* is a fixed number of consecutive units (bytes or words) of one document. Its *anchor* is its minimizer,
the shorter run of units inside it with the smallest hash, so equal windows have equal anchors. Consecutive windows
with the same anchor form a *segment*. A window whose anchor occurs only once in the corpus cannot be a duplicate,
so only segments with shared anchors are shuffled, after deduplication within each block. Hashes are only used to
filter and partition segments; window equality is always checked on content.

An anchor with too many segments for one task is a hot key, flagged as ``crowded``. Its segments are split into
single windows and partitioned by their full content, so that even a passage found in a third of all documents
does not overload any task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when, xxhash64

from fleetgrid.llm.arrays import (
    Texts,
    build_list_array,
    mix64,
    ragged_indices,
    rolling_hashes,
    rolling_minima,
    build_span_lists,
    run_start_mask,
)
from fleetgrid.llm.blocks import Blocks, block_id_column
from fleetgrid.llm.corpus import declared
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import stage

# Takes segments sorted by group and returns the start and end of the span in each that repeats an earlier document.
RepeatFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

_ANCHORS_PER_BUCKET = 1 << 20
_WINDOWS_PER_PASS = 1 << 15
_HALF_HASH_BITS = np.uint64(32)

_ANCHOR_COUNT_SCHEMA = (
    "bucket bigint, block bigint, marks array<int>, counts array<int>"
)
_SHARED_ANCHOR_SCHEMA = (
    "bucket bigint, block bigint, marks array<int>, crowded array<boolean>"
)
_SEGMENT_SCHEMA = "block bigint, number int, first_doc bigint, anchor bigint, anchor_at int, crowded boolean, text binary"
_REPEAT_SCHEMA = "block bigint, number int, start int, end int"
_DEDUPLICATED_SCHEMA = "doc_id bigint, n_units bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


class ByteUnits:
    """Byte-level view of texts. Text ``i`` is ``values[starts[i]:ends[i]]``."""

    usual_bytes = 1

    def __init__(self, texts: Texts) -> None:
        self.texts = texts
        self.values = texts.bytes
        self.starts = texts.starts
        self.ends = texts.ends

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes in each range."""
        return (
            self.texts.data[start:end]
            for start, end in zip(memoryview(starts), memoryview(ends))
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given byte ranges removed."""
        return self.texts.without(rows, starts, ends)


class WordUnits:
    """Word-level view of texts. ``values`` holds the word hashes."""

    usual_bytes = 4

    def __init__(self, texts: Texts) -> None:
        self.texts, self.words = texts, texts.words()
        self.values = texts.hashes(self.words.starts, self.words.ends)
        self.starts, self.ends = self.words.bounds[:-1], self.words.bounds[1:]

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range, joined by single spaces."""
        substrings = ByteUnits(self.texts).contents(
            self.words.starts[starts], self.words.ends[ends - 1]
        )
        return (b" ".join(substring.split()) for substring in substrings)

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given word ranges and the whitespace after them removed."""
        byte_ends = np.minimum(
            np.append(self.words.starts, len(self.texts.data))[ends],
            self.texts.ends[rows],
        )
        return self.texts.without(rows, self.words.starts[starts], byte_ends)


@dataclass(frozen=True)
class WindowConfig:
    """Unit type, window length, anchor length, and the segment count (``crowd``) above which an anchor is a hot key."""

    units: type[ByteUnits] | type[WordUnits]
    length: int
    anchor_length: int
    crowd: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "a window must be at least one unit long, and no shorter than its anchor"
            )


@dataclass(frozen=True)
class SegmentedCorpus:
    """A corpus split into blocks, with the anchors in each block that occur more than once in the whole corpus."""

    blocks: Blocks
    shared: DataFrame
    windows: WindowConfig
    buckets: int

    @classmethod
    def of(
        cls, documents: DataFrame, windows: WindowConfig, block_bytes: int
    ) -> "SegmentedCorpus":
        """Count all anchors, shuffling them as 32-bit fingerprints into buckets whose number scales with the corpus."""
        blocks = Blocks.of(declared(documents), block_bytes)
        estimated_anchors = (
            blocks.text_bytes
            / windows.units.usual_bytes
            * 2
            / (windows.length - windows.anchor_length + 2)
        )
        buckets = max(1, math.ceil(estimated_anchors / _ANCHORS_PER_BUCKET))
        counts_df = blocks.map(
            partial(_count_anchors, windows, buckets), _ANCHOR_COUNT_SCHEMA
        )
        shared_df = counts_df.groupBy("bucket").applyInArrow(
            lambda rows: _find_shared_anchors(rows, windows.crowd),
            _SHARED_ANCHOR_SCHEMA,
        )
        return cls(blocks, stage(shared_df).frame, windows, buckets)

    def segments(self) -> DataFrame:
        """Return the distinct segments in each block that have a shared anchor.

        Each row has the segment's ``text``, ``first_doc`` (the lowest id in the block containing it), ``crowded``
        (whether it is a single window of a hot anchor) and ``anchor_at`` (the anchor's offset in units). Segments
        that share a window have the same ``anchor``.
        """
        segments_df = self.blocks.deliver(
            self.shared,
            partial(_list_segments, self.windows, self.buckets),
            _SEGMENT_SCHEMA,
        )
        return segments_df.withColumn(
            "anchor", when(col("crowded"), xxhash64("text")).otherwise(col("anchor"))
        )

    def without_repeats(self, grouped_df: DataFrame, find: RepeatFinder) -> DataFrame:
        """Remove repeated spans, returning each row's ``doc_id``, ``n_units``, removed ``spans`` and ``kept`` bytes.

        ``grouped_df`` holds the segments plus a ``group`` key, which must be equal for segments that share a window.
        """
        sorted_df = grouped_df.repartition(
            get_shuffle_partitions(grouped_df.sparkSession), "group"
        ).sortWithinPartitions("group", "crowded", "text", "first_doc")
        repeats_df = sorted_df.mapInArrow(partial(_find_repeats, find), _REPEAT_SCHEMA)
        # Pad with empty arrays, because a long run of null arrays takes quadratic time to convert to Arrow.
        padded_df = repeats_df.withColumns({"marks": array(), "crowded": array()})
        messages_df = self.shared.unionByName(padded_df, allowMissingColumns=True)
        return self.blocks.deliver(
            messages_df,
            partial(_remove_repeated_spans, self.windows, self.buckets),
            _DEDUPLICATED_SCHEMA,
        )


@dataclass(frozen=True)
class _Segments:
    """A block's segments in columnar form: row index, unit range, anchor and anchor offset."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    anchor_at: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Segments":
        return _Segments(*(column[index] for column in vars(self).values()))


def _build_segments(
    documents: pa.Table,
    units: ByteUnits | WordUnits,
    windows: WindowConfig,
    buckets: int,
) -> _Segments:
    """Build the segments of documents with a non-null id. Each anchor id packs a bucket and a 32-bit fingerprint."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(units.values) - windows.length + 1, _WINDOWS_PER_PASS):
        values = units.values[offset : offset + _WINDOWS_PER_PASS + windows.length - 1]
        hashes = rolling_hashes(values, windows.anchor_length)
        keys = (hashes << _HALF_HASH_BITS) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = rolling_minima(keys, windows.length - windows.anchor_length + 1)
        run_starts = np.flatnonzero(run_start_mask(min_keys))
        anchor_starts = min_keys[run_starts].astype(np.uint32).astype(np.int64)
        parts.append(
            (offset + run_starts, offset + anchor_starts, mix64(hashes[anchor_starts]))
        )
    run_starts, anchor_starts, hashes = map(np.concatenate, zip(*parts))
    run_starts, anchor_starts, hashes = (
        column[run_start_mask(anchor_starts)]
        for column in (run_starts, anchor_starts, hashes)
    )

    rows = np.searchsorted(units.starts, anchor_starts, "right") - 1
    starts = np.maximum(run_starts, units.starts[rows])
    ends = np.minimum(
        np.append(run_starts, len(units.values))[1:] + windows.length - 1,
        units.ends[rows],
    )
    anchors = (hashes % np.uint64(buckets << 32)).astype(np.int64)
    has_id = documents["doc_id"].is_valid().to_numpy()
    return _Segments(rows, starts, ends, anchors, anchor_starts - starts)[
        (ends - starts >= windows.length) & has_id[rows]
    ]


class _SharedSegments:
    """The segments in a block that have a shared anchor, dictionary-encoded by content."""

    def __init__(
        self, documents: pa.Table, shared: pa.Table, windows: WindowConfig, buckets: int
    ) -> None:
        self.units = windows.units(Texts.of(documents["text"]))
        segments = _build_segments(documents, self.units, windows, buckets)
        parent_rows, fingerprints = _explode_list_column(shared["marks"])
        anchors = (shared["bucket"].to_numpy()[parent_rows] << 32) | fingerprints.view(
            np.uint32
        )
        match_indices = (
            pc.index_in(segments.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        segments = segments[match_indices >= 0]
        is_hot = _explode_list_column(shared["crowded"])[1][
            match_indices[match_indices >= 0]
        ]

        segment_indices, window_offsets = ragged_indices(
            np.where(is_hot, segments.ends - segments.starts - windows.length + 1, 1)
        )
        self.all = segments[segment_indices]
        self.crowded = is_hot[segment_indices]
        self.all.starts[:] += window_offsets
        self.all.ends[self.crowded] = self.all.starts[self.crowded] + windows.length
        self.all.anchor_at[self.crowded] = 0

        self.contents: dict[bytes, int] = {}
        contents = self.units.contents(self.all.starts, self.all.ends)
        self.numbers = np.fromiter(
            (self.contents.setdefault(text, len(self.contents)) for text in contents),
            np.int64,
        )
        self.docs = documents["doc_id"].fill_null(0).to_numpy()[self.all.rows]
        self.first_docs = np.full(len(self.contents), np.iinfo(np.int64).max)
        np.minimum.at(self.first_docs, self.numbers, self.docs)


def _count_anchors(
    windows: WindowConfig, buckets: int, documents: pa.Table
) -> pa.Table:
    segments = _build_segments(
        documents, windows.units(Texts.of(documents["text"])), windows, buckets
    )
    anchors, counts = np.unique(segments.anchors, return_counts=True)
    bucket_ids, sizes = np.unique(anchors >> 32, return_counts=True)
    fingerprints = build_list_array(anchors.astype(np.int32), sizes)
    counts = build_list_array(counts.astype(np.int32), sizes)
    return pa.table(
        {
            "bucket": bucket_ids,
            "block": block_id_column(documents, len(bucket_ids)),
            "marks": fingerprints,
            "counts": counts,
        }
    )


def _find_shared_anchors(bucket: pa.Table, hot_key_threshold: int) -> pa.Table:
    parent_rows, fingerprints = _explode_list_column(bucket["marks"])
    anchor_indices = np.unique(fingerprints, return_inverse=True)[1]
    totals = np.bincount(anchor_indices, _explode_list_column(bucket["counts"])[1])[
        anchor_indices
    ]
    is_shared = totals > 1
    sizes = np.bincount(parent_rows[is_shared], minlength=len(bucket))
    fingerprints = build_list_array(fingerprints[is_shared], sizes)
    is_hot = build_list_array(totals[is_shared] > hot_key_threshold, sizes)
    shared_anchors = pa.table(
        {
            "bucket": bucket["bucket"],
            "block": bucket["block"],
            "marks": fingerprints,
            "crowded": is_hot,
        }
    )
    return shared_anchors.filter(sizes > 0)


def _list_segments(
    windows: WindowConfig, buckets: int, documents: pa.Table, shared: pa.Table
) -> pa.Table:
    segments = _SharedSegments(documents, shared, windows, buckets)
    segment_ids, first_indices = np.unique(segments.numbers, return_index=True)
    return pa.table(
        {
            "block": block_id_column(documents, len(segment_ids)),
            "number": segment_ids.astype(np.int32),
            "first_doc": segments.first_docs,
            "anchor": segments.all.anchors[first_indices],
            "anchor_at": segments.all.anchor_at[first_indices].astype(np.int32),
            "crowded": segments.crowded[first_indices],
            "text": pa.array(list(segments.contents), pa.binary()),
        }
    )


def _find_repeats(
    find: RepeatFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in filter(len, _rebatch_by_group(batches)):
        starts, ends = (offsets.astype(np.int32) for offsets in find(segments))
        repeats = pa.table(
            {
                "block": segments["block"],
                "number": segments["number"],
                "start": starts,
                "end": ends,
            }
        )
        yield from repeats.filter(starts < ends).to_batches()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across batches.

    Hot-key windows only need to be compared with identical windows, so only their earliest copy is carried over.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*carryover, pa.Table.from_batches([batch])])
        last_is_hot = rows["crowded"][-1].as_py()
        in_last_group = pc.equal(rows["group"], rows["group"][-1])
        if last_is_hot:
            in_last_group = pc.and_(
                in_last_group, pc.equal(rows["text"], rows["text"][-1])
            )
        last_group_start = pc.index(in_last_group, True).as_py()
        yield rows if last_is_hot else rows.slice(0, last_group_start)
        carryover = [rows.slice(last_group_start, 1 if last_is_hot else None)]
    yield from carryover


def _remove_repeated_spans(
    windows: WindowConfig, buckets: int, documents: pa.Table, messages: pa.Table
) -> pa.Table:
    is_repeat = messages["number"].is_valid()
    segments = _SharedSegments(
        documents, messages.filter(pc.invert(is_repeat)), windows, buckets
    )
    repeats = messages.filter(is_repeat)
    occurrences = segments.all
    units = segments.units
    repeat_offsets = np.zeros((2, len(segments.contents)), np.int64)
    repeat_offsets[:, repeats["number"].to_numpy()] = (
        repeats["start"].to_numpy(),
        repeats["end"].to_numpy(),
    )

    # The offsets apply to the block's first document containing a segment. In later ones, the whole segment is a repeat.
    is_later = segments.docs > segments.first_docs[segments.numbers]
    starts, ends = np.where(
        is_later,
        [occurrences.starts, occurrences.ends],
        occurrences.starts + repeat_offsets[:, segments.numbers],
    )
    rows, starts, ends = _merge_intervals(
        *(column[starts < ends] for column in (occurrences.rows, starts, ends))
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_units": units.ends - units.starts,
            "spans": build_span_lists(
                rows,
                starts - units.starts[rows],
                ends - units.starts[rows],
                len(documents),
            ),
            "kept": units.without(rows, starts, ends),
        }
    )


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = run_start_mask(rows)
    is_new_interval[1:] |= starts[1:] > max_ends[:-1]
    return (
        rows[is_new_interval],
        starts[is_new_interval],
        max_ends[np.roll(is_new_interval, -1)],
    )


def _explode_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every element in a list column."""
    column = column.combine_chunks()
    return column.value_parent_indices().to_numpy(), column.flatten().to_numpy(
        zero_copy_only=False
    )
