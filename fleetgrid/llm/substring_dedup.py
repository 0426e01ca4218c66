"""Removes passages that already occur in an earlier document, using prefix-partitioned suffix trees.

The tree is sparse: it holds only the suffixes that start at a shared anchor (see ``segments``), each truncated at the
end of its segment. No repeat is missed, since all copies of a window have their anchor at the same word. The
partitioning follows Mansour et al., "ERA: efficient serial and parallel suffix tree construction" (2011).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    split,
    substring_index,
    when,
    xxhash64,
)

from fleetgrid.llm.arrays import equal_value_ranges
from fleetgrid.llm.blocks import BLOCK_BYTES
from fleetgrid.llm.segments import SegmentedCorpus, WindowConfig, WordUnits
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import stage

# Even a few words rarely repeat by chance, and short anchors produce fewer suffixes.
_ANCHOR_LENGTH_RATIO = 0.3


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    subtree_suffixes: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Prefixes are extended until each has at
    most ``subtree_suffixes`` suffixes. A task builds the subtree for one prefix at a time and reads the maximal
    repeats from its deep internal nodes. Duplicates are detected on the original input, before any removal.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal removed ``spans`` (word offsets, end
    exclusive) and the ``kept`` text, in which each remaining word is followed by its original whitespace.

    Null text is treated as empty, and texts of fewer than ``min_words`` words are unchanged. Rows with a null
    ``doc_id`` are never matched, and rows with the same id are not deduplicated against each other. Each text is
    processed whole, in memory proportional to its length. Other columns are ignored, and empty input returns no rows.
    """
    windows = WindowConfig(
        WordUnits,
        min_words,
        math.ceil(_ANCHOR_LENGTH_RATIO * min_words),
        subtree_suffixes,
    )
    corpus = SegmentedCorpus.of(documents, windows, block_bytes)
    deduped_df = corpus.without_repeats(
        group_by_prefix(corpus.segments(), windows),
        partial(_find_repeated_spans, windows),
    )
    return deduped_df.select(
        "doc_id", col("n_units").alias("n_words"), "spans", col("kept").cast("string")
    )


def group_by_prefix(segments: DataFrame, windows: WindowConfig) -> DataFrame:
    """Add a ``group`` key: the hash of the suffix's shortest prefix of 1, 2, 4, ... words that fits the group limit.

    A prefix never needs to be longer than a non-``crowded`` anchor, and a ``crowded`` window is its own anchor, so
    every node deep enough to represent a repeat lies within a subtree.
    """
    anchor_words = when(col("crowded"), windows.length).otherwise(windows.anchor_length)
    anchor_text = array_join(
        F.slice(
            split(col("text").cast("string"), " "), col("anchor_at") + 1, anchor_words
        ),
        " ",
    )

    def hash_prefix(n_words: int) -> Column:
        return xxhash64(substring_index("head", " ", n_words))

    suffixes_df, n_words = (
        stage(segments.drop("anchor").withColumn("head", anchor_text)).frame.withColumn(
            "group", hash_prefix(1)
        ),
        1,
    )
    while n_words < windows.length:
        oversized = stage(
            suffixes_df.groupBy("group").count().filter(col("count") > windows.crowd)
        )
        if not oversized.rows:
            break
        n_words *= 2
        new_group = when(col("count").isNull(), col("group")).otherwise(
            hash_prefix(n_words)
        )
        suffixes_df = (
            lookup_join(suffixes_df, oversized, ["group"], "left", "count")
            .withColumn("group", new_group)
            .drop("count")
        )
    return suffixes_df.drop("head")


@dataclass(slots=True)
class _Node:
    """A compressed trie node representing the first ``depth`` words of ``path``, a prefix of all its ``leaves``."""

    depth: int
    path: Sequence[bytes]
    children: dict[bytes, "_Node"]
    leaves: list[int]


def _find_internal_nodes(
    sequences: Iterable[tuple[int, Sequence[bytes]]],
) -> list[_Node]:
    """Build a compressed trie from ``(leaf id, words)`` pairs and return the nodes with more than one leaf."""
    nodes = [_Node(0, [], {}, [])]
    for leaf, words in sequences:
        node = nodes[0]
        node.leaves.append(leaf)
        while (depth := node.depth) < len(words):
            child = node.children.get(words[depth])
            if child is None:
                nodes.append(child := _Node(len(words), words, {}, []))
            elif words[depth : child.depth] != child.path[depth : child.depth]:
                while depth < len(words) and words[depth] == child.path[depth]:
                    depth += 1
                nodes.append(
                    child := _Node(
                        depth, words, {child.path[depth]: child}, child.leaves.copy()
                    )
                )
            node.children[words[node.depth]] = child
            child.leaves.append(leaf)
            node = child
    return [node for node in nodes if len(node.leaves) > 1]


def _find_maximal_repeats(
    segments: Sequence[Sequence[bytes]],
    anchor_offsets: Sequence[int],
    windows: WindowConfig,
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the word counts before and from the anchor, and the segment indices, of each long repeat in a subtree.

    An internal node is a right-maximal repeat. The words preceding its suffixes, reversed, form a second trie
    whose internal nodes are the repeats that are also left-maximal.
    """
    for node in _find_internal_nodes(
        enumerate(words[offset:] for words, offset in zip(segments, anchor_offsets))
    ):
        if node.depth >= windows.anchor_length:
            for left in _find_internal_nodes(
                (leaf, segments[leaf][: anchor_offsets[leaf]][::-1])
                for leaf in node.leaves
            ):
                if left.depth + node.depth >= windows.length:
                    yield left.depth, node.depth, left.leaves


def _find_repeated_spans(
    windows: WindowConfig, segments: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's repeated word range. Its repeats all overlap at the anchor, so one range covers them."""
    texts, anchor_offsets, doc_ids = (
        segments[name].to_pylist() for name in ("text", "anchor_at", "first_doc")
    )
    left_lengths = [0] * len(texts)
    right_lengths = [0] * len(texts)
    for start, end in equal_value_ranges(segments["group"].to_numpy()):
        subtree = [text.split() for text in texts[start:end]]
        for left, right, leaves in _find_maximal_repeats(
            subtree, anchor_offsets[start:end], windows
        ):
            rows = [start + leaf for leaf in leaves]
            min_doc_id = min(doc_ids[row] for row in rows)
            for row in rows:
                if doc_ids[row] > min_doc_id:
                    left_lengths[row], right_lengths[row] = max(
                        left_lengths[row], left
                    ), max(right_lengths[row], right)
    return np.subtract(anchor_offsets, left_lengths), np.add(
        anchor_offsets, right_lengths
    )
