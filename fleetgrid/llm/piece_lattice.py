"""SentencePiece segmentation as a best-path (Viterbi) search over a lattice, in the max-plus semiring.

Every occurrence of a piece in a text is an edge. In a unigram model, the edge weight is the piece's score. In a
BPE model, it is -1 if running BPE on the previous piece plus this piece yields exactly those two pieces, and
negative infinity otherwise. Only one path then has a finite weight, and it equals the BPE tokenization of the
whole text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

A *split point* is a position between two adjacent characters that no piece spans. Every path passes through it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetgrid.llm.arrays import (
    size_bounded_ranges,
    equal_value_ranges,
    build_list_array,
    mix64,
    counts_to_offsets,
)

_SPACE_MARK = "▁"
_NONCHARACTER = "\U0010ffff"
_SEPARATOR = 0x110000
_CODE_BITS = 21
_UTF8_LIMITS = (0x80, 0x800, 0x10000)

# As in SentencePiece, an unknown character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_LATTICE_CHARACTERS = 1 << 18
_MEMO_BITS = 20


@dataclass(frozen=True)
class Chunk:
    """The range ``start`` to ``end`` of ``text``, which includes context on each side where the document continues."""

    text: str
    start: int
    end: int


class PieceLattice:
    """Encoder and decoder for a serialised SentencePiece model. The model must have byte fallback enabled."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        is_special = [
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        ]
        is_normal = ~np.any([*is_special, processor.is_byte(ids)], axis=0)
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self._unknown = processor.unk_id()
        if self._unknown in self._byte_ids:
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text"
            )
        self._texts = [
            text if normal else ""
            for text, normal in zip(processor.id_to_piece(ids), is_normal)
        ]
        self._ids = {
            text: piece_id for piece_id, text in enumerate(self._texts) if text
        }
        self._lengths = np.array([max(len(text), 1) for text in self._texts])
        self._scores = np.array(processor.get_score(ids))
        self._scores[self._unknown] = self._scores[is_normal].min() - _UNKNOWN_PENALTY
        self._merges = not _is_unigram(processor)
        self.longest = int(self._lengths.max())

        prefixes = list(
            dict.fromkeys(
                text[:end] for text in self._ids for end in range(len(text) + 1)
            )
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._trie_pieces = np.array(
            [self._ids.get(prefix, self._unknown) for prefix in prefixes]
        )
        self._spanned = {prefix[-2:] for prefix in prefixes if len(prefix) > 1}

        surfaces = [text.replace(_SPACE_MARK, " ").encode() for text in self._texts]
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        )

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation, including whitespace escaping. Nulls are treated as empty strings."""
        return [
            self.processor.normalize(text) if text else "" for text in texts.to_pylist()
        ]

    def segment(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the best-path token ids of each normalised text, deduplicating the substrings between split points."""
        codes, offsets = _to_code_points(texts)
        char_indices, is_spanned = self._spanned_table
        is_split = np.ones(len(codes) + 1, bool)
        char_indices = char_indices[codes]
        is_split[1:-1] = ~is_spanned[char_indices[:-1], char_indices[1:]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        buffers = [
            None,
            pa.py_buffer(split_points * codes.itemsize),
            pa.py_buffer(codes),
        ]
        substrings = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()

        lengths = pc.binary_length(substrings.dictionary).to_numpy() // codes.itemsize
        codes = np.frombuffer(substrings.dictionary.buffers()[2] or b"", codes.dtype)
        starts = counts_to_offsets(lengths)
        path_batches = [build_list_array(np.empty(0, np.int32), lengths[:0])]
        for lo, hi in size_bounded_ranges(lengths, _LATTICE_CHARACTERS):
            path_batches.append(
                self._best_paths(
                    codes[starts[lo] : starts[hi]], counts_to_offsets(lengths[lo:hi])
                )
            )
        paths = pa.concat_arrays(path_batches).take(substrings.indices)
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(split_points, offsets)), paths.values
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, or to None if it is null or contains a null or out-of-vocabulary id."""
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._texts))
        )
        surfaces = self._surfaces.take(pc.if_else(in_vocab, ids.values, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
        texts = pc.if_else(ids.is_valid(), joined, None).to_pylist()
        return [
            (
                None
                if t is None
                else t.removeprefix(self._added_prefix).decode(errors="replace")
            )
            for t in texts
        ]

    def states(self, text: str, pos: int) -> list[tuple[int, int]]:
        """Return the states at boundary ``pos``: the ranges of all pieces that can cover the next character.

        The start and end of a document each have a single state, an empty range.
        """
        if pos in (0, len(text)):
            return [(pos, pos)]
        return [
            (start, end)
            for start in range(max(0, pos - self.longest + 1), pos + 1)
            for end in range(pos + 1, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> list[np.ndarray]:
        """Compute each chunk's matrix of best-path weights from every entry state to every exit state.

        The weights are exact up to a per-chunk constant, which does not affect which path is best.
        """
        subproblems = [list(self._crossings(chunk)) for chunk in chunks]
        distinct = list(
            dict.fromkeys(subproblem for rows in subproblems for subproblem in rows)
        )
        weights = {}
        for lo, hi in size_bounded_ranges(
            np.array([len(text) + 1 for text, _, _ in distinct]), _LATTICE_CHARACTERS
        ):
            texts, entries, exits = zip(*distinct[lo:hi])
            codes, starts = _append_separators(*_to_code_points(texts))
            best_weights, last_pieces = self._forward(codes, starts, np.array(entries))
            counts = np.array([len(text_exits) for text_exits in exits])
            positions, exit_pieces = np.concatenate(exits).T
            positions = positions + np.repeat(starts[:-1], counts)
            totals = best_weights[positions] + self._weights(
                last_pieces[positions], exit_pieces
            )
            weights.update(
                zip(distinct[lo:hi], np.split(totals, np.cumsum(counts)[:-1]))
            )
        return [
            np.array([weights[subproblem] for subproblem in rows])
            for rows in subproblems
        ]

    def _crossings(
        self, chunk: Chunk
    ) -> Iterator[tuple[str, int, tuple[tuple[int, int], ...]]]:
        """Yield one subproblem per entry state: the remaining text, the entry piece id, and the exit states.

        Each exit state is an (offset in the remaining text, piece id) pair. The text between the first and last
        split points adds the same weight to every path, so it is skipped.
        """
        text = chunk.text
        entries = self.states(chunk.text, chunk.start)
        exits = self.states(chunk.text, chunk.end)
        interior = range(max(1, *(end for _, end in entries)), exits[0][0] + 1)
        first_split = next(
            (pos for pos in interior if text[pos - 1 : pos + 1] not in self._spanned),
            None,
        )
        shortened = text
        if first_split is not None:
            last_split = next(
                pos
                for pos in reversed(interior)
                if text[pos - 1 : pos + 1] not in self._spanned
            )
            shortened = text[:first_split] + _NONCHARACTER + text[last_split:]
        for start, end in entries:
            shift = len(text) - len(shortened) + end
            exit_edges = tuple(
                (begin - shift, self._ids.get(text[begin:stop], self._unknown))
                for begin, stop in exits
            )
            yield shortened[end:], self._ids.get(
                text[start:end], self._unknown
            ), exit_edges

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every edge, using a vectorised trie walk from all positions."""
        starts = np.flatnonzero(codes != _SEPARATOR)
        nodes = self._trie.get_indexer(codes[starts]) + 1
        edges = [(starts, self._trie_pieces[nodes])]
        for depth in range(1, self.longest):
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = (
                self._trie.get_indexer(
                    nodes[active] << _CODE_BITS | codes[starts + depth]
                )
                + 1
            )
            pieces = self._trie_pieces[nodes]
            matched = np.flatnonzero(pieces != self._unknown)
            edges.append((starts[matched], pieces[matched]))
        starts, pieces = zip(*edges)
        return np.concatenate(starts), np.concatenate(pieces)

    def _forward(
        self, codes: np.ndarray, starts: np.ndarray, entry_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning the weight and last piece of the best path to every position.

        ``entry_pieces`` holds the piece preceding each text. All texts advance together, one character per step.
        """
        sources, pieces = self._edges(codes)
        targets = sources + self._lengths[pieces]
        steps = (np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts)))[
            targets
        ]
        steps = steps.astype(np.min_scalar_type(steps.max(initial=0)))
        order = np.argsort(steps, kind="stable")
        best_weights = np.full(len(codes), -np.inf)
        last_pieces = np.full(len(codes), self._unknown)
        best_weights[starts[:-1]], last_pieces[starts[:-1]] = 0, entry_pieces
        for lo, hi in equal_value_ranges(steps[order]):
            source, target, piece = (
                column[order[lo:hi]] for column in (sources, targets, pieces)
            )
            totals = best_weights[source] + self._weights(last_pieces[source], piece)
            np.maximum.at(best_weights, target, totals)
            best_edges = np.flatnonzero(totals == best_weights[target])
            last_pieces[target[best_edges]] = piece[best_edges]
        return best_weights, last_pieces

    def _best_paths(self, codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Backtrack the best path through each text, with byte fallback for unknown characters. No text may be empty."""
        codes, starts = _append_separators(codes, offsets)
        last_pieces = self._forward(codes, starts, np.array(self._unknown))[1]
        is_end = np.zeros(len(codes), bool)
        positions = starts[1:] - 1
        text_starts = starts[:-1]
        while len(positions):
            is_end[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
            positions, text_starts = (
                positions[positions > text_starts],
                text_starts[positions > text_starts],
            )
        ends = np.flatnonzero(is_end)
        is_unknown = last_pieces[ends] == self._unknown
        unknown_codes = codes[ends[is_unknown] - 1]
        token_counts = np.ones(len(ends), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            _UTF8_LIMITS, unknown_codes, "right"
        )
        ids = np.repeat(last_pieces[ends].astype(np.int32), token_counts)
        ids[ids == self._unknown] = self._byte_ids[
            list(unknown_codes.astype("<u4").tobytes().decode("utf-32-le").encode())
        ]
        return build_list_array(
            ids, np.diff(counts_to_offsets(token_counts)[np.searchsorted(ends, starts)])
        )

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's weight given the previous piece. The unknown id also denotes the start of a text."""
        if not self._merges:
            return self._scores[pieces]
        pairs = prev_pieces * len(self._texts) + pieces
        slots = (mix64(pairs.view(np.uint64)) >> np.uint64(64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            inverse, new_pairs = pd.factorize(pairs[misses])
            is_valid = np.array(
                [
                    self._stay_apart(*divmod(pair, len(self._texts)))
                    for pair in new_pairs.tolist()
                ]
            )
            self._memo[slots[misses]] = entries[misses] = (new_pairs << 1 | is_valid)[
                inverse
            ]
        return np.array([-np.inf, -1.0])[entries & 1]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check that BPE (highest score first, then leftmost) on two concatenated pieces yields the same two pieces."""
        left = self._texts[left_id]
        right = self._texts[right_id]
        get_score = self._merge_scores.get
        symbols = list(left + right)
        boundary = len(left) - 1
        scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while (best_score := max(scores, default=-math.inf)) > -math.inf:
            if (i := scores.index(best_score)) == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return len(symbols) == bool(left) + bool(right)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The underlying SentencePiece processor, used for normalisation."""
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _merge_scores(self) -> dict[str, float]:
        return dict(zip(self._texts, self._scores.tolist()))

    @cached_property
    def _memo(self) -> np.ndarray:
        """Fixed-size cache for :meth:`_stay_apart`. Each entry packs the piece pair, with the result in the low bit."""
        return np.full(1 << _MEMO_BITS, -1)

    @cached_property
    def _spanned_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from code point to compact index, and from index pair to whether a piece spans that bigram."""
        pairs = _to_code_points(list(self._spanned))[0].reshape(-1, 2)
        alphabet = np.unique(pairs)
        char_indices = np.zeros(_SEPARATOR, np.min_scalar_type(len(alphabet)))
        char_indices[alphabet] = np.arange(1, len(alphabet) + 1)
        is_spanned = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        is_spanned[char_indices[pairs[:, 0]], char_indices[pairs[:, 1]]] = True
        return char_indices, is_spanned


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two consecutive chunks. The product is associative."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_boundary_states(
    matrices: Sequence[np.ndarray], entry_state: int = 0, exit_state: int = 0
) -> list[int]:
    """Return the state at every chunk boundary on the best path from ``entry_state`` to ``exit_state``.

    The up-sweep multiplies adjacent matrices pairwise in a balanced tree. The down-sweep uses the known outer
    states of each product to resolve the state between its two factors.
    """
    if len(matrices) == 1:
        return [entry_state, exit_state]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    unpaired = matrices[len(matrices) // 2 * 2 :]
    outer_states = find_best_boundary_states(
        [*(max_plus_product(*pair) for pair in pairs), *unpaired],
        entry_state,
        exit_state,
    )
    states = []
    for (left, right), (start_state, end_state) in zip(pairs, pairwise(outer_states)):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + outer_states[len(pairs) :]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", nbest_size=2))
    except RuntimeError:
        return False


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the text offsets."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), counts_to_offsets(
        lengths
    )


def _append_separators(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator at the end position of each text and shift the offsets. No piece can span a separator."""
    return np.insert(
        codes.astype(np.int64), offsets[1:], _SEPARATOR
    ), offsets + np.arange(len(offsets))
