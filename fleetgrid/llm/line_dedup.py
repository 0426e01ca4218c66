"""Deduplicates runs of lines across the corpus using content-defined chunking."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType, StructType
from xxhash import xxh3_64_intdigest

from fleetgrid.llm.blocks import BLOCK_BYTES, Blocks, block_id_column
from fleetgrid.llm.corpus import TEXT_SCHEMA, declared
from fleetgrid.operators.skew import lookup_join
from fleetgrid.sources.scratch import stage

_ROLLING_BASE = 0x5DEECE66D
_ROLLING_MODULUS = (1 << 61) - 1

_CHUNKS = (
    "place bigint, doc_id bigint, start bigint, end bigint, hash bigint, block bigint"
)
_RESULT = f"{TEXT_SCHEMA}, n_lines bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_chunks(
    documents: DataFrame,
    carry: Sequence[str] = (),
    window_lines: int = 2,
    min_lines: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove byte-identical duplicate line chunks, keeping the first occurrence by ``doc_id`` and line number.

    Texts are split on line feeds and chunked by :func:`find_chunk_boundaries`. A chunk has at least ``min_lines``
    non-blank lines, so a single common line is never removed on its own and shorter texts are unchanged. Chunk
    hashes are counted first. Only chunks with a duplicate hash are fetched and compared, and hot keys are spread
    across tasks.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the input and removed line counts ``n_lines``
    and ``n_removed``, the removed ``spans`` (zero-based line numbers, end exclusive), and the pass-through columns
    named in ``carry``.

    Null texts stay null and, like empty texts, have zero lines. Rows with a null ``doc_id`` are unchanged and do not
    affect other rows. Identical chunks that tie on id and line number, as in duplicate rows, are all kept or all
    removed. Long texts are not truncated. Other columns are ignored, and empty input produces no rows.
    """
    if window_lines < 1 or min_lines < 2:
        raise ValueError(
            "the rolling hash needs at least one line, and a chunk at least two"
        )
    result_schema = DataType.fromDDL(_RESULT)
    carry_schema = StructType(
        [documents.schema[name] for name in carry if name not in result_schema.names]
    )
    carry_aliases = [f"carried_{i}" for i in range(len(carry_schema))]
    docs_df = declared(
        documents, StructType([*result_schema[:2], *carry_schema]).toDDL()
    ).toDF("doc_id", "text", *carry_aliases)
    blocks = Blocks.of(docs_df, block_bytes)

    chunks_df = stage(
        blocks.map(partial(_list_chunks, window_lines, min_lines), _CHUNKS)
    ).frame
    duplicate_hashes = stage(chunks_df.groupBy("hash").count().filter("count > 1"))
    candidates_df = lookup_join(
        chunks_df, duplicate_hashes, ["hash"], "semi", "count"
    ).select(*chunks_df.columns)
    fetched_df = stage(
        blocks.deliver(candidates_df, _fetch_chunks, f"{_CHUNKS}, content binary")
    ).frame

    position = struct("doc_id", "start")
    first_occurrences = stage(
        fetched_df.groupBy("hash", col("content").alias("original")).agg(
            F.min(position).alias("first")
        )
    )
    is_duplicate = (col("content") == col("original")) & (position > col("first"))
    duplicates_df = (
        lookup_join(fetched_df, first_occurrences, ["hash"])
        .filter(is_duplicate)
        .select("block", "place", "start", "end")
    )
    output_schema = StructType([*result_schema, *docs_df.schema[2:]]).toNullable()
    return blocks.deliver(
        duplicates_df, partial(_remove_chunks, carry_aliases), output_schema
    ).toDF(*result_schema.names, *carry_schema.names)


def find_chunk_boundaries(
    lines: Sequence[bytes], window_lines: int = 2, min_lines: int = 2
) -> list[int]:
    """Return the index of each chunk's first line, followed by the total line count.

    A Rabin-Karp rolling hash is computed over the hashes of the last ``window_lines`` lines. A chunk ends where that
    hash is a strict local minimum over the ``min_lines - 1`` lines on either side. Boundaries therefore depend only
    on nearby content, not on position, and chunks have at least ``min_lines`` lines and ``2 * min_lines - 1`` on
    average. Blank lines are neither hashed nor counted, and belong to the preceding chunk.
    """
    non_blank_indices = _non_blank_line_indices(lines)
    line_hashes = [xxh3_64_intdigest(lines[i]) for i in non_blank_indices]
    outgoing_weight = pow(_ROLLING_BASE, window_lines, _ROLLING_MODULUS)
    window_hashes, state = [], 0
    for incoming, outgoing in zip(line_hashes, [0] * window_lines + line_hashes):
        window_hashes.append(
            state := (state * _ROLLING_BASE + incoming - outgoing * outgoing_weight)
            % _ROLLING_MODULUS
        )
    split_points = [
        non_blank_indices[end]
        for end in range(min_lines, len(non_blank_indices) - min_lines + 1)
        if window_hashes[end - 1]
        < min(
            window_hashes[end - min_lines : end - 1]
            + window_hashes[end : end + min_lines - 1]
        )
    ]
    return [0, *split_points, len(lines)]


def _non_blank_line_indices(lines: Sequence[bytes]) -> list[int]:
    return [i for i, line in enumerate(lines) if line and not line.isspace()]


def _split_lines(documents: pa.Table) -> list[list[bytes]]:
    return [
        text.split(b"\n") if text else []
        for text in documents["text"].cast(pa.large_binary()).to_pylist()
    ]


def _chunk_hash(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _list_chunks(window_lines: int, min_lines: int, documents: pa.Table) -> pa.Table:
    chunks = [
        (row_index, doc_id, start, end, _chunk_hash(b"\n".join(lines[start:end])))
        for row_index, (doc_id, lines) in enumerate(
            zip(documents["doc_id"].to_pylist(), _split_lines(documents))
        )
        if doc_id is not None and len(_non_blank_line_indices(lines)) >= min_lines
        for start, end in pairwise(
            find_chunk_boundaries(lines, window_lines, min_lines)
        )
    ]
    columns = dict(
        zip(
            ["place", "doc_id", "start", "end", "hash"],
            np.array(chunks, np.int64).reshape(-1, 5).T,
        )
    )
    return pa.table({**columns, "block": block_id_column(documents, len(chunks))})


def _chunk_ranges(chunks: pa.Table) -> list[tuple[int, int, int]]:
    return list(zip(*(chunks[name].to_pylist() for name in ("place", "start", "end"))))


def _fetch_chunks(documents: pa.Table, chunks: pa.Table) -> pa.Table:
    lines = _split_lines(documents)
    contents = [
        b"\n".join(lines[row_index][start:end])
        for row_index, start, end in _chunk_ranges(chunks)
    ]
    return chunks.append_column("content", pa.array(contents, pa.binary()))


def _remove_chunks(
    carried: Sequence[str], documents: pa.Table, copies: pa.Table
) -> pa.Table:
    texts = documents["text"].cast(pa.large_binary()).to_pylist()
    lines = _split_lines(documents)
    spans = [[] for _ in texts]
    for row_index, start, end in sorted(_chunk_ranges(copies)):
        spans[row_index].append((start, end))
    for row_index, removed_spans in enumerate(spans):
        if removed_spans:
            gaps = pairwise([(0, 0), *removed_spans, (len(lines[row_index]), 0)])
            texts[row_index] = b"\n".join(
                line
                for (_, gap_start), (gap_end, _) in gaps
                for line in lines[row_index][gap_start:gap_end]
            )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_lines": [len(doc_lines) for doc_lines in lines],
            "n_removed": [
                sum(end - start for start, end in removed_spans)
                for removed_spans in spans
            ],
            "spans": pa.array(spans, _SPANS),
            **{name: documents[name] for name in carried},
        }
    )
