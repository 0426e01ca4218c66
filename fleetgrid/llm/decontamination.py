"""Detects benchmark contamination in documents using a size-partitioned MinHash containment search.

A benchmark item is much shorter than a document, so their Jaccard similarity is near zero even if the document
contains the entire item. The search is therefore asymmetric. An item's MinHash sketch is its ``k`` smallest shingle
hashes. A document's sketch is all its hashes up to the maximum in any item sketch, so it grows with the document
(Broder, 1997). The fraction of an item's sketch found in a document's sketch is an unbiased estimate of containment.
As in LSH Ensemble (Zhu et al., 2016), the index is partitioned by set size, and each partition has its own
sketch length and minimum match count. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgrid.llm.corpus import TABLE_SCHEMAS, declared, document_join_key, spread
from fleetgrid.operators.skew import lookup_join, staged_join
from fleetgrid.sources.scratch import StagedTable, stage

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Partition p holds the items with 2^p to 2^(p + 1) - 1 shingles.
_NUM_PARTITIONS = 31
_SUFFICIENT_SKETCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Partition:
    """Parameters of a size partition: the sketch length and the minimum hash matches (``quota``) for a candidate."""

    sketch_length: int
    quota: int

    @classmethod
    def tuned(
        cls, partition_index: int, threshold: float, miss_rate: float
    ) -> "Partition":
        """Choose the highest ``quota`` whose false negative rate at containment ``threshold`` is within ``miss_rate``.

        A document at the threshold lacks a bounded number of an item's shingles. A sketch longer than that bound
        has no false negatives, which is the case in the partitions of short items.
        """
        max_missing = math.floor(
            (1 - threshold) * (2 ** (partition_index + 1) - 1) + _ROUNDING_TOLERANCE
        )

        def get_min_matches(length: int) -> int:
            binomial_pmf = (
                math.comb(length, k) * threshold**k * (1 - threshold) ** (length - k)
                for k in range(length)
            )
            return max(
                length - max_missing,
                sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)),
            )

        length = next(
            length
            for length in count(min(2**partition_index // 2, _SUFFICIENT_SKETCH_SIZE))
            if get_min_matches(length) > 0
        )
        return cls(length, get_min_matches(length))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find (document, item) pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    Text is tokenised into lowercase alphanumeric words, so matching ignores case, whitespace and punctuation.
    Every candidate is verified against the actual shingles. Returns ``doc_id``, ``item_id``, ``n_shared``, the
    item's ``n_shingles``, their ratio ``containment``, and the ``text_hash`` from ``corpus.document_join_key``.

    An item with fewer than ``shingle_words`` words is matched as a single phrase. Null texts and texts without
    words match nothing. The threshold is inclusive. Duplicate rows in either table produce one pair, while
    different texts with the same id (including null) are searched separately. Long texts are not truncated.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and shingles must have words"
        )
    texts = spread(declared(documents)).select(
        document_join_key().alias("document"), "text"
    )
    items = _prepare_benchmark_items(benchmark, shingle_words)
    index = _build_sketch_index(
        items,
        shingle_words,
        [Partition.tuned(p, threshold, miss_rate) for p in range(_NUM_PARTITIONS)],
    )
    max_hash_by_width = dict(
        index.frame.groupBy("width").agg(F.max("hash")).collect()
    ) or {shingle_words: 0}

    sketches = concat(
        *[
            _threshold_sketch(max_hash, width)
            for width, max_hash in max_hash_by_width.items()
        ]
    )
    doc_hashes = _with_words(texts).select("document", explode(sketches).alias("hash"))
    match_counts = (
        lookup_join(doc_hashes, index, ["hash"])
        .groupBy("document", "item", "quota")
        .count()
    )
    candidates = stage(match_counts.filter("count >= quota").select("document", "item"))

    pairs = _count_shared_shingles(texts, items, candidates, list(max_hash_by_width))
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    scored_pairs = pairs.select(
        "document.doc_id",
        "item.item_id",
        "n_shared",
        "n_shingles",
        containment,
        "document.text_hash",
    )
    return scored_pairs.filter(col("containment") >= threshold)


def drop_contaminated_documents(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, keeping only the declared schema's columns."""
    contaminated = stage(
        matches.select(struct("doc_id", "text_hash").alias("document")).distinct()
    )
    df = declared(documents, TABLE_SCHEMAS["documents"])
    return lookup_join(
        df.withColumn("document", document_join_key()),
        contaminated,
        ["document"],
        "anti",
    ).select(*df.columns)


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate benchmark items and add their ``words``, shingle ``width``, ``shingles`` and ``n_shingles``."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = _with_words(
        declared(benchmark, TABLE_SCHEMAS["benchmark"])
        .distinct()
        .select(item_key, "text")
    )
    items = items.filter("size(words) > 0").withColumn(
        "width", least(size("words"), lit(shingle_words))
    )
    return items.withColumn("shingles", _distinct_shingles(col("width"))).withColumn(
        "n_shingles", size("shingles")
    )


def _build_sketch_index(
    items: DataFrame, shingle_words: int, partitions: list[Partition]
) -> StagedTable:
    """Build an inverted index with one row per hash in each item's sketch."""
    partition_index = F.length(F.bin("n_shingles")) - 1
    sketch_length = get(
        lit([partition.sketch_length for partition in partitions]), partition_index
    )
    min_matches = get(
        lit([partition.quota for partition in partitions]), partition_index
    ).alias("quota")
    hashes = _map_shingles(
        col("width"), lambda start: _shingle_hash(start, shingle_words)
    )
    sketch = F.slice(sort_array(array_distinct(hashes)), 1, sketch_length)
    return stage(
        items.select("item", "width", min_matches, explode(sketch).alias("hash"))
    )


def _threshold_sketch(max_hash: int, width: int) -> Column:
    hashes = _map_shingles(lit(width), lambda start: _shingle_hash(start, width))
    return array_distinct(F.filter(hashes, lambda value: value <= max_hash))


def _count_shared_shingles(
    texts: DataFrame, items: DataFrame, candidates: StagedTable, widths: list[int]
) -> DataFrame:
    """Compute the exact number of shared shingles for each candidate (document, item) pair.

    A common phrase in a short item can produce many candidate documents, so their shingles are filtered to those
    present in the benchmark before the shuffle.
    """
    item_shingles = stage(
        items.select("item", "n_shingles", explode("shingles").alias("shingle"))
    )
    candidate_item_shingles = staged_join(candidates, item_shingles, ["item"])
    candidate_docs = _with_words(lookup_join(texts, candidates, ["document"], "semi"))
    doc_shingles = candidate_docs.select(
        "document",
        explode(concat(*[_distinct_shingles(lit(w)) for w in widths])).alias("shingle"),
    )
    matched_doc_shingles = lookup_join(
        doc_shingles, item_shingles, ["shingle"], "semi"
    ).distinct()
    shared_shingles = candidate_item_shingles.join(
        matched_doc_shingles.hint("merge"), ["document", "shingle"], "semi"
    )
    return shared_shingles.groupBy("document", "item", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    ).drop("text")


def _distinct_shingles(width: Column) -> Column:
    return array_distinct(
        _map_shingles(
            width, lambda start: array_join(F.slice("words", start + 1, width), " ")
        )
    )


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash the ``width`` words beginning at index ``start``.

    Out-of-range words are null and leave the hash unchanged, so a short item hashes as a narrower shingle.
    """
    return xxhash64(*[get("words", start + offset) for offset in range(width)])


def _map_shingles(width: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the start index of each sliding window of size ``width`` over ``words``, returning an array."""
    starts = when(
        size("words") >= width, sequence(lit(0), size("words") - width)
    ).otherwise(array())
    return transform(starts, func)
