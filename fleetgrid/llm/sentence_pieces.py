"""SentencePiece encoding and decoding. Large documents are parallelised across tasks with a max-plus scan."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from fleetgrid.llm.arrays import build_list_array, slice_batches
from fleetgrid.llm.corpus import declared, replace_invalid_utf8, spread
from fleetgrid.llm.piece_lattice import Chunk, PieceLattice, find_best_boundary_states
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import stage

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Larger slices contain more duplicate words, which are segmented only once.
_SLICE_BYTES = 4 << 20

_CHUNK_SCHEMA = "row bigint, doc_id bigint, digest binary, number bigint, text string, start bigint, end bigint"
_MATRIX_SCHEMA = "row bigint, number bigint, entries bigint, weights array<double>"
_STATE_SCHEMA = "row bigint, number bigint, entry bigint, exit bigint"
_ENCODED_CHUNK_SCHEMA = (
    "row bigint, number bigint, doc_id bigint, digest binary, token_ids array<int>"
)
_ENCODED_DOCUMENT_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
)


def load_lattice(model_path: str | None = None) -> PieceLattice:
    """Load a lattice from a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return PieceLattice(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
        ).read_bytes()
    )


def encode(
    documents: DataFrame,
    lattice: PieceLattice,
    giant_bytes: int = 16_384,
    chunk_chars: int = 4096,
) -> DataFrame:
    """Encode each text with a best-path lattice search, producing the same ids as SentencePiece on the whole text.

    Texts larger than ``giant_bytes`` are split every ``chunk_chars`` characters, even mid-word. Each chunk
    produces a transfer matrix between the pieces that can span its two boundaries. Only these small matrices are
    shuffled to a single task, where their max-plus products determine the piece at every boundary. Each chunk is
    then backtracked independently. A smaller text is a single chunk with known boundary states, and needs only
    that last step. Neither size parameter affects the ids.

    Returns one row per input row: ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if
    decoding reproduces the text. It is false if normalisation changes the text or a literal U+2581 becomes a space.

    Null and empty texts have no tokens. Rows are encoded independently, so null ids and duplicate rows pass
    through. Ties between merges go to the leftmost. Other columns are ignored, and empty input produces no rows.
    Invalid UTF-8 bytes are replaced with U+FFFD, and the round trip is checked against the text after replacement.
    """
    if chunk_chars < 2 * lattice.longest:
        raise ValueError(f"a chunk must have at least {2 * lattice.longest} characters")
    docs_df = declared(documents)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    is_large = zeroifnull(octet_length("text")) > giant_bytes
    encoded_small_df = replace_invalid_utf8(
        spread(docs_df.filter(~is_large))
    ).mapInArrow(partial(_encode_whole_documents, lattice), _ENCODED_DOCUMENT_SCHEMA)

    # Stage the chunks to materialise the row ids, which a retried task might otherwise assign differently.
    large_df = replace_invalid_utf8(docs_df.filter(is_large)).withColumn(
        "row", monotonically_increasing_id()
    )
    chunks_df = stage(
        large_df.mapInArrow(
            partial(_split_into_chunks, lattice, chunk_chars), _CHUNK_SCHEMA
        )
    ).frame
    # Filter null join keys up front. The join would add this filter to only one branch, preventing shuffle reuse.
    chunks_df = chunks_df.filter("row IS NOT NULL AND number IS NOT NULL").repartition(
        num_partitions, "row", "number"
    )
    states_df = (
        chunks_df.mapInArrow(
            partial(_compute_transfer_matrices, lattice), _MATRIX_SCHEMA
        )
        .groupBy("row")
        .applyInArrow(_resolve_boundary_states, _STATE_SCHEMA)
    )
    encoded_chunks_df = chunks_df.join(
        states_df.hint("merge"), ["row", "number"]
    ).mapInArrow(partial(_trace_back, lattice), _ENCODED_CHUNK_SCHEMA)
    return encoded_small_df.unionByName(
        encoded_chunks_df.groupBy("row").applyInArrow(
            lambda doc_chunks: _assemble_document(lattice, doc_chunks),
            _ENCODED_DOCUMENT_SCHEMA,
        )
    )


def decode(token_ids: Column | str, lattice: PieceLattice) -> Column:
    """Decode an array of token ids to text. Control ids are dropped, and invalid UTF-8 bytes become U+FFFD.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(lattice.decode(ids), pa.string())

    return arrow_udf(decode_batch, "string")(token_ids)


def _encode_whole_documents(
    lattice: PieceLattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        ids = lattice.segment(lattice.normalise(batch["text"]))
        yield _build_encoded_batch(
            lattice, batch["doc_id"], _hash_texts(batch["text"]), ids
        )


def _split_into_chunks(
    lattice: PieceLattice, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = []
        for row_index, (text, digest) in enumerate(
            zip(lattice.normalise(batch["text"]), _hash_texts(batch["text"]))
        ):
            for chunk_index, start in enumerate(range(0, max(len(text), 1), size)):
                context_start = max(0, start - lattice.longest)
                end = min(len(text), start + size)
                chunks.append(
                    (
                        row_index,
                        digest,
                        chunk_index,
                        text[context_start : end + lattice.longest],
                        start - context_start,
                        end - context_start,
                    )
                )
        row_indices, *columns = map(pa.array, zip(*chunks))
        names = ["row", "doc_id", "digest", "number", "text", "start", "end"]
        yield pa.record_batch(
            [
                batch["row"].take(row_indices),
                batch["doc_id"].take(row_indices),
                *columns,
            ],
            names,
        )


def _compute_transfer_matrices(
    lattice: PieceLattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        matrices = lattice.transfer_matrices(_to_chunks(batch))
        matrix_columns = {
            "entries": [len(matrix) for matrix in matrices],
            "weights": [matrix.ravel() for matrix in matrices],
        }
        yield pa.record_batch(
            {"row": batch["row"], "number": batch["number"], **matrix_columns}
        )


def _resolve_boundary_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("number")
    flat_matrices = zip(chunks["weights"].to_numpy(), chunks["entries"].to_pylist())
    states = find_best_boundary_states(
        [weights.reshape(num_entries, -1) for weights, num_entries in flat_matrices]
    )
    return pa.table(
        {
            "row": chunks["row"],
            "number": chunks["number"],
            "entry": states[:-1],
            "exit": states[1:],
        }
    )


def _trace_back(
    lattice: PieceLattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk from the piece of its entry state up to, but excluding, the piece of its exit state."""
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        chunk_texts = []
        for chunk, entry_state, exit_state in zip(
            _to_chunks(batch), batch["entry"].to_pylist(), batch["exit"].to_pylist()
        ):
            entry_span = lattice.states(chunk.text, chunk.start)[entry_state]
            exit_span = lattice.states(chunk.text, chunk.end)[exit_state]
            chunk_texts.append(chunk.text[entry_span[0] : exit_span[0]])
        yield batch.select(["row", "number", "doc_id", "digest"]).append_column(
            "token_ids", lattice.segment(chunk_texts)
        )


def _assemble_document(lattice: PieceLattice, encoded_chunks: pa.Table) -> pa.Table:
    ids = encoded_chunks.sort_by("number")["token_ids"].combine_chunks().flatten()
    doc_id = encoded_chunks["doc_id"][:1].combine_chunks()
    digest = encoded_chunks["digest"][:1].to_pylist()
    return pa.table(
        _build_encoded_batch(
            lattice, doc_id, digest, build_list_array(ids, np.array([len(ids)]))
        )
    )


def _to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(
        map(Chunk, *(batch[name].to_pylist() for name in ("text", "start", "end")))
    )


def _hash_texts(texts: pa.Array) -> list[bytes]:
    return [
        xxh3_128_digest(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _build_encoded_batch(
    lattice: PieceLattice,
    doc_ids: pa.Array,
    digests: Sequence[bytes],
    ids: pa.ListArray,
) -> pa.RecordBatch:
    round_trips = [
        xxh3_128_digest(text.encode()) == digest
        for text, digest in zip(lattice.decode(ids), digests)
    ]
    n_tokens = ids.value_lengths().cast(pa.int64())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "token_ids": ids,
            "n_tokens": n_tokens,
            "round_trip": round_trips,
        }
    )
