"""Vectorised helpers for processing text within a task: batch slicing, word splitting, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# By default a word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])

_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Texts:
    """Texts stored as byte ranges of one UTF-8 buffer, delimited and padded by whitespace. Nulls count as empty."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Pack an Arrow string or binary column into a single buffer."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths + 1) - 1
        return cls(b"\n".join([*texts, b" " * 8]), ends - lengths, ends)

    @property
    def bytes(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    def words(self, is_word_byte: np.ndarray = NON_WHITESPACE_MASK) -> WordSpans:
        """Split the texts into words: maximal runs of bytes flagged in the 256-entry lookup table ``is_word_byte``."""
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(self.data.translate(is_word_byte.tobytes()), bool),
                prepend=False,
            )
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        range_idx, chunk_idx = ragged_indices((lengths[long_ranges] - 1) // 8)
        range_idx = long_ranges[range_idx]
        offset = 8 * (chunk_idx + 1)
        tail_chunks = (
            uint64_view[starts[range_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offset, 8)]
        )
        np.add.at(
            hashes,
            range_idx,
            mix64(tail_chunks + offset.astype(np.uint64) * np.uint64(_GOLDEN)),
        )
        return hashes

    def without(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return each text's bytes with sorted, disjoint ranges removed; ``row_indices`` maps each range to its text."""
        part_starts = np.sort(np.append(self.starts, ends))
        part_ends = np.sort(np.append(self.ends, starts))
        parts = [
            self.data[start:end]
            for start, end in zip(part_starts.tolist(), part_ends.tolist())
        ]
        offsets = counts_to_offsets(
            np.bincount(row_indices, minlength=len(self.starts)) + 1
        )
        return pa.array(
            [b"".join(parts[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.binary(),
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes in ``column``, not counting each slice's last row."""
    for batch in batches:
        for start, end in size_bounded_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def size_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose total size, excluding the last item, is below ``limit``."""
    return equal_value_ranges(counts_to_offsets(sizes)[:-1] // limit)


def equal_value_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the index range of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the position within that row for each element of a ragged array with these lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group spans into one list per row. The spans must be sorted by ``row_indices``."""
    return build_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(row_indices, minlength=num_rows),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_A)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_B)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window in O(log window_size) passes, then apply :func:`mix64`."""
    values = values.astype(np.uint64, copy=False)
    hashes, width = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_GOLDEN, width, 1 << 64)) + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[width:]
            width += 1
    return mix64(hashes)


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
