"""Finds near-duplicate documents with MinHash LSH over word n-grams and clusters them into similarity classes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from fleetgrid.llm.arrays import build_list_array, slice_batches
from fleetgrid.llm.corpus import TABLE_SCHEMAS, declared, document_join_key, spread
from fleetgrid.llm.minhash import Banding, hash_ngrams, jaccard_matrix
from fleetgrid.operators.graphs import connected_components, find_local_components
from fleetgrid.operators.skew import lookup_join, with_group_totals
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import StagedTable, stage

# Approximate limit on the total n-grams per tile side, so a side holds fewer texts when they are long.
_MAX_NGRAMS_PER_SIDE = 1 << 19

_SIGNATURE_SCHEMA = "document struct<doc_id: bigint, text_hash: bigint>, digest binary, grams bigint, signature array<bigint>"


def similarity_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    tile_texts: int = 1024,
) -> DataFrame:
    """Cluster documents with a self-join on word n-gram Jaccard similarity of at least ``threshold``.

    Exact duplicates are collapsed into one text first. The LSH bands and rows are chosen so that a pair at the
    threshold becomes a candidate with probability ``recall``. Texts are shuffled by band hash, and each candidate
    pair is verified once, in its first matching band, using all of its n-gram hashes. Large buckets are split into
    tiles of about ``tile_texts`` by ``tile_texts`` texts and distributed across tasks. Each tile emits only link
    counts and a spanning forest, so pairs are never materialised as rows and none is dropped.

    Returns one row per ``doc_id``: ``class_id``, the minimum id in its connected component; ``n_links``, the number
    of other similar documents, including exact duplicates; ``n_rows``, the row count for that id; and ``text_hash``.

    Words are split on ASCII whitespace and are not normalised. A text with fewer than ``n`` words is one n-gram.
    Null texts and texts without words have no links. The threshold is inclusive. Rows that share an id are treated
    as one document, using the text with the largest ``text_hash``; rows with a null id are dropped. Long texts are
    not truncated. Other columns are ignored, and empty input produces no rows.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    docs_df = (
        declared(documents)
        .filter("doc_id IS NOT NULL")
        .select(document_join_key().alias("document"), "text")
    )
    hashed_df = spread(docs_df).withColumn(
        "digest", unhex(sha2(coalesce("text", lit("")), 256))
    )
    signatures_df = stage(
        _deduplicate_by_id(
            hashed_df.mapInArrow(
                partial(_compute_signatures, banding, n), _SIGNATURE_SCHEMA
            )
        )
    ).frame
    signature_aggs = [any_value(name).alias(name) for name in ("grams", "signature")]
    distinct_df = signatures_df.groupBy("digest").agg(
        F.min("document").alias("first"), count("*").alias("copies"), *signature_aggs
    )
    distinct_texts = stage(distinct_df.withColumn("node", col("first.doc_id")))

    tiles_df = _with_texts(
        _assign_tiles(distinct_texts.frame, tile_texts), distinct_texts.frame, docs_df
    )
    grouped_tiles = tiles_df.repartition(
        get_shuffle_partitions(docs_df.sparkSession), "tile"
    ).groupBy("tile")
    edges_df = grouped_tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, threshold, n),
        "a bigint, b bigint, links bigint",
    )
    components = _find_similarity_components(stage(edges_df).frame)

    members_df = lookup_join(
        signatures_df.select("document", "n_rows", "digest"),
        distinct_texts,
        ["digest"],
        key_size="copies",
    )
    members_df = members_df.select("document", "n_rows", "copies", "grams", "node")
    return lookup_join(members_df, components, ["node"], "left").selectExpr(
        "document.doc_id",
        "if(grams > 0, coalesce(class_id, node), document.doc_id) AS class_id",
        "if(grams > 0, copies - 1 + coalesce(links, 0), 0) AS n_links",
        "n_rows",
        "document.text_hash",
    )


def deduplicate_by_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row for the lowest ``doc_id`` in each class from :func:`similarity_classes`, plus all null-id rows."""
    docs_df = declared(documents, TABLE_SCHEMAS["documents"])
    duplicates = stage(
        classes.filter("doc_id != class_id OR n_rows > 1").select(
            "doc_id", "class_id", "text_hash"
        )
    )
    repeated_representatives = stage(
        duplicates.frame.filter("doc_id = class_id").select("doc_id", "text_hash")
    )
    unique_df = lookup_join(docs_df, duplicates, ["doc_id"], "anti")
    if not repeated_representatives.rows:
        return unique_df
    matched_df = lookup_join(
        docs_df.withColumn("text_hash", xxhash64("text")),
        repeated_representatives,
        ["doc_id", "text_hash"],
        "semi",
    )
    return unique_df.unionByName(
        matched_df.groupBy("doc_id")
        .agg(F.max(struct(*docs_df.columns)).alias("row"))
        .select("row.*")
    )


def _compute_signatures(
    banding: Banding, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ngram_hashes, counts = hash_ngrams(batch["text"], n)
        signatures = build_list_array(
            banding.band_hashes(ngram_hashes, counts[counts > 0]).ravel(),
            banding.bands * (counts > 0),
        )
        yield batch.drop_columns("text").append_column(
            "grams", pa.array(counts)
        ).append_column("signature", signatures)


def _deduplicate_by_id(signatures_df: DataFrame) -> DataFrame:
    per_id_df = signatures_df.groupBy("document.doc_id").agg(
        F.max(struct("*")).alias("row"), count("*").alias("n_rows")
    )
    return per_id_df.select("row.*", "n_rows")


def _assign_tiles(texts_df: DataFrame, tile_texts: int) -> DataFrame:
    """Return one row per ``tile`` and ``node``, with the tile's ``bands`` and the node's ``is_left`` flag.

    A node is a distinct text, identified by its lowest ``doc_id``. Each LSH bucket is hash-partitioned into sides
    of bounded size. A tile is either a pair of sides or a single left side compared with itself. Near-duplicates
    collide in most bands, so buckets with identical members share their tiles.
    """
    bands_df = texts_df.select(
        "node", "grams", posexplode("signature").alias("band", "bucket")
    )
    num_sides = ceil(
        greatest(
            count("*") / tile_texts,
            F.sum(least("grams", lit(_MAX_NGRAMS_PER_SIDE))) / _MAX_NGRAMS_PER_SIDE,
        )
    )
    buckets = stage(
        bands_df.groupBy("bucket")
        .agg(count("*").alias("size"), num_sides.alias("sides"))
        .filter("size > 1")
    )
    collisions_df = lookup_join(bands_df, buckets, ["bucket"], key_size="size")
    replicated_df = collisions_df.selectExpr(
        "*",
        "pmod(xxhash64(node), sides) AS own",
        "explode(sequence(0, sides - 1)) AS other",
    )
    tiles_df = replicated_df.groupBy(
        "bucket", "band", least("own", "other"), greatest("own", "other")
    ).agg(
        expr(
            "sort_array(collect_list(struct(node, own <= other AS is_left))) AS members"
        ),
        expr(
            "if(every(own = other), count(*) > 1, any(own < other) AND any(own > other)) AS has_pairs"
        ),
    )
    distinct_tiles_df = (
        tiles_df.filter("has_pairs")
        .groupBy("members")
        .agg(collect_set("band").alias("bands"))
    )
    return stage(
        distinct_tiles_df.selectExpr(
            "unhex(md5(string(members))) AS tile", "bands", "inline(members)"
        )
    ).frame


def _with_texts(
    members_df: DataFrame, texts_df: DataFrame, docs_df: DataFrame
) -> DataFrame:
    """Join ``text``, ``signature`` and ``copies`` onto each tile member, fetching only the texts that tiles need."""
    required_nodes = stage(members_df.select("node").distinct())
    fetched_df = lookup_join(
        docs_df.withColumn("node", col("document.doc_id")),
        required_nodes,
        ["node"],
        "semi",
    )
    metadata_df = texts_df.selectExpr("first AS document", "signature", "copies")
    enriched_df = fetched_df.dropDuplicates(["document"]).join(
        metadata_df.hint("merge"), "document"
    )
    return members_df.join(enriched_df.hint("merge"), "node")


def _verify_candidates(tile: pa.Table, threshold: float, n: int) -> pa.Table:
    """Verify a tile's candidate pairs and return a spanning forest of the matches.

    Each row holds a matched node ``a``, its component's root ``b``, and the number of documents linked to ``a``.
    """
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_left = tile["is_left"].to_numpy()
    bands = tile["bands"][0].as_py()
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    is_unmatched = (left[:, None] < right) | ~is_left[right]
    is_candidate = np.zeros_like(is_unmatched)
    for band in range(max(bands) + 1):
        is_first_match = is_unmatched & (
            signatures[left, band, None] == signatures[right, band]
        )
        is_unmatched ^= is_first_match
        if band in bands:
            is_candidate |= is_first_match

    left, right = (
        left[row_mask := is_candidate.any(axis=1)],
        right[column_mask := is_candidate.any(axis=0)],
    )
    edges = np.empty((2, 0), np.int64)
    if len(candidates := np.union1d(left, right)):
        ngram_hashes, counts = hash_ngrams(tile["text"].take(candidates), n)
        similarity = jaccard_matrix(
            ngram_hashes,
            counts,
            np.searchsorted(candidates, left),
            np.searchsorted(candidates, right),
        )
        left_indices, right_indices = np.nonzero(
            is_candidate[row_mask][:, column_mask] & (similarity >= threshold)
        )
        edges = np.stack([left[left_indices], right[right_indices]])

    node_ids = tile["node"].to_numpy()
    link_counts = np.bincount(
        edges.ravel(), tile["copies"].to_numpy()[edges[::-1].ravel()], len(tile)
    ).astype(np.int64)
    return pa.table(
        {
            "a": node_ids,
            "b": node_ids[find_local_components(len(tile), edges)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _find_similarity_components(edges_df: DataFrame) -> StagedTable:
    """Return each linked ``node`` with its total ``links`` and the ``class_id`` of its connected component."""
    components_df = stage(connected_components(edges_df.select("a", "b"))).frame
    classes_df = with_group_totals(
        components_df, ["component"], class_id=F.min("node")
    ).drop("component")
    link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return stage(classes_df.join(link_counts_df.hint("merge"), "node"))
