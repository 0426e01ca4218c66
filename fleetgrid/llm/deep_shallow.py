"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort sorts the suffixes up to a shallow depth. Each group that is still tied is then sorted with a
blind trie, which reads every suffix in full only once. Both phases are vectorised across groups,
so every step is a single array operation.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetgrid.llm.arrays import counts_to_offsets, run_start_mask

_KEY_BYTES = 8

# Trie insertion is sequential, so larger groups are first partitioned further by quicksort.
_MAX_TRIE_SUFFIXES = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: bytes,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, sorted by bucket and first ``depth`` bytes.

    Tied suffixes within a bucket all get the minimum rank of their group. Bucket ids are zero-based, and every
    suffix must be at least ``depth`` bytes long.
    """
    ranks, needs_deep_sort = _multikey_quicksort(
        data, starts, buckets, depth, shallow_depth
    )
    if len(deep_ids := np.flatnonzero(needs_deep_sort)):
        deep_ids = deep_ids[np.argsort(ranks[deep_ids])]
        tails = sliding_window_view(
            np.frombuffer(data, np.uint8), depth - shallow_depth
        )[starts[deep_ids] + shallow_depth]
        ranks[deep_ids] += _BlindTries(tails, run_start_mask(ranks[deep_ids])).ranks()
    return ranks


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting rank of each suffix's final group, and whether that group still needs a trie sort.

    Each pass does a three-way partition of every active group around a random pivot. Only the partition equal to
    the pivot advances to the next key, which is the next eight bytes read as one integer.
    """
    keys_by_offset = np.ndarray(
        len(data), ">u8", data + bytes(_KEY_BYTES), strides=(1,)
    ).astype(np.uint64)
    keys_by_offset >>= np.uint64(8 * max(0, _KEY_BYTES - depth))
    ranks = np.empty(len(starts), np.int64)
    needs_deep_sort = np.zeros(len(starts), bool)
    suffix_ids = np.random.default_rng(0).permutation(len(starts))
    group_ids = buckets[suffix_ids]
    start_ranks = counts_to_offsets(np.bincount(buckets))[:-1]
    prefix_lens = np.zeros(len(start_ranks), np.int64)
    while len(suffix_ids):
        keys = keys_by_offset[
            starts[suffix_ids]
            + np.minimum(prefix_lens, max(0, depth - _KEY_BYTES))[group_ids]
        ]
        pivots = np.empty(len(prefix_lens), np.uint64)
        pivots[group_ids] = keys
        pivots = pivots[group_ids]
        part_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(part_ids, minlength=3 * len(prefix_lens))
        n_less, n_equal = sizes[::3], sizes[1::3]
        start_ranks = np.column_stack(
            [start_ranks, start_ranks + n_less, start_ranks + n_less + n_equal]
        ).ravel()
        prefix_lens = np.column_stack(
            [prefix_lens, prefix_lens + _KEY_BYTES, prefix_lens]
        ).ravel()
        is_tied = (sizes > 1) & (prefix_lens < depth)
        is_active = is_tied & (
            (prefix_lens < shallow_depth) | (sizes > _MAX_TRIE_SUFFIXES)
        )

        active = np.flatnonzero(is_active[part_ids])
        done = np.flatnonzero(~is_active[part_ids])
        ranks[suffix_ids[done]], needs_deep_sort[suffix_ids[done]] = (
            start_ranks[part_ids[done]],
            is_tied[part_ids[done]],
        )
        suffix_ids = suffix_ids[active]
        group_ids = (np.cumsum(is_active) - 1)[part_ids[active]]
        start_ranks = start_ranks[is_active]
        prefix_lens = prefix_lens[is_active]
    return ranks, needs_deep_sort


class _BlindTries:
    """One binary Patricia trie per contiguous group of rows in ``strings``, with the rows as leaves.

    Node ``i`` is the leaf for row ``i``, and node ``n + i`` is the branch node created by inserting it. A branch node
    stores only the position of the bit at which its subtrees differ. The children of node ``k`` are stored in slots
    ``2k`` and ``2k + 1``. The first row of a trie creates no branch, so a slot of its unused node holds the root.
    """

    def __init__(self, strings: np.ndarray, is_trie_start: np.ndarray) -> None:
        self.strings = strings
        self.size = len(strings)
        self.bits = 8 * strings.shape[1]
        first_rows = np.flatnonzero(is_trie_start)
        self.root_slots = 2 * (self.size + first_rows)[np.cumsum(is_trie_start) - 1]
        self.fork_bits = np.full(2 * self.size, self.bits)
        self.children = np.empty(4 * self.size, np.int64)
        self.children[self.root_slots[first_rows]] = first_rows
        rows = first_rows
        continues_trie = np.append(~is_trie_start, False)
        while len(rows := rows[continues_trie[rows + 1]] + 1):
            self._insert(rows)

    def ranks(self) -> np.ndarray:
        """Return each row's rank within its trie, i.e. the number of rows that sort strictly before it."""
        ranks = np.zeros(self.size, np.int64)
        for rows, slots in self._descents(
            np.arange(self.size), np.full(self.size, self.bits)
        ):
            branch_ids = np.unique(slots // 2, return_inverse=True)[1]
            is_right = slots % 2
            ranks[rows] += (
                is_right
                * np.bincount(branch_ids[is_right == 0], minlength=len(rows))[
                    branch_ids
                ]
            )
        return ranks

    def _insert(self, rows: np.ndarray) -> None:
        """Insert at most one row per trie: find a leaf by blind search, then branch at the first differing bit."""
        leaves = self.children[self._slots_at(rows, np.full(len(rows), self.bits))]
        differences = self.strings[rows] ^ self.strings[leaves]
        is_new = differences.any(axis=1)
        rows = rows[is_new]
        differences = differences[is_new]
        byte_offsets = (differences != 0).argmax(axis=1)
        bit_offsets = (
            8 * byte_offsets
            + _LEADING_ZEROS[differences[np.arange(len(rows)), byte_offsets]]
        )

        slots = self._slots_at(rows, bit_offsets)
        branch_ids = self.size + rows
        sides = self._bits_of(rows, bit_offsets)
        self.fork_bits[branch_ids] = bit_offsets
        (
            self.children[2 * branch_ids + sides],
            self.children[2 * branch_ids + 1 - sides],
        ) = (rows, self.children[slots])
        self.children[slots] = branch_ids

    def _slots_at(self, rows: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot where each row's path reaches a leaf, or a branch node at or beyond its bit limit."""
        final_slots = self.root_slots[rows]
        for active, slots in self._descents(rows, bit_limits):
            final_slots[active] = slots
        return final_slots

    def _descents(
        self, rows: np.ndarray, bit_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of the rows that branch before their bit limit and the slots they follow."""
        active = np.arange(len(rows))
        slots = self.root_slots[rows]
        while (
            can_descend := self.fork_bits[self.children[slots]] < bit_limits[active]
        ).any():
            active = active[can_descend]
            branch_ids = self.children[slots[can_descend]]
            slots = 2 * branch_ids + self._bits_of(
                rows[active], self.fork_bits[branch_ids]
            )
            yield active, slots

    def _bits_of(self, rows: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (self.strings[rows, bit_offsets // 8] >> (7 - bit_offsets % 8)) & 1
