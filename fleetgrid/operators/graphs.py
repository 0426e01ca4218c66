"""Connected components and PageRank on edge lists with source node ``a`` and destination node ``b``.

Every iteration is staged in the shared folder, so lineage stays short and a lost executor costs at
most one iteration.
"""

import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, zeroifnull

from fleetgrid.operators.skew import lookup_join, with_group_totals
from fleetgrid.sources.scratch import StagedTable, stage

# Number of Arrow batches a task holds at a time: one million edges with Spark's default batch size.
_BATCHES_IN_MEMORY = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the ID of one of its members.

    Each iteration assigns the nodes new pseudo-random ranks. Each task finds the components of its own
    edges, and every node is contracted into the lowest-ranked node that any task connects it to. The graph
    shrinks by a constant factor per iteration, regardless of path lengths and node degrees
    (based on Boegeholz, Brand and Todor, "In-database connected component analysis").
    """
    labels = None
    for seed in count():
        ranked_edges = _to_undirected(edges).selectExpr(
            "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
        )
        local_roots = stage(
            ranked_edges.mapInArrow(
                _compute_local_roots, "node bigint, root bigint, rank bigint"
            )
        )
        best_roots = local_roots.frame.groupBy(col("node").alias("follower")).agg(
            expr("min_by(root, rank) AS leader"),
            expr("min(root) != max(root) AS joins_trees"),
        )
        root_mapping = stage(best_roots, unsettled=count_if("joins_trees"))
        if labels is None:
            labels = root_mapping.frame.selectExpr(
                "follower AS node", "leader AS component"
            )
        else:
            labels = _relabel_nodes(labels, "component", root_mapping)
            labels = labels if root_mapping.is_broadcastable else stage(labels).frame
        if not root_mapping.measures["unsettled"]:
            return labels
        edges = _relabel_nodes(
            _relabel_nodes(
                local_roots.frame.selectExpr("node AS a", "root AS b"),
                "a",
                root_mapping,
            ),
            "b",
            root_mapping,
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after exactly ``iterations`` steps over edges with a ``weight``.

    Scores sum to 1, so the mass from teleportation and dangling nodes is a uniform ``base_score`` for all
    nodes. Only the mass received over edges has to be stored.
    """
    nodes = stage(nodes)
    weighted_edges = with_group_totals(edges, ["a"], outgoing=F.sum("weight"))
    transitions = stage(
        weighted_edges.select(
            "a", "b", (damping * col("weight") / col("outgoing")).alias("share")
        )
    ).frame
    num_nodes = max(nodes.rows, 1)
    base_score, incoming_mass = 1 / num_nodes, None

    def with_score(df: DataFrame) -> DataFrame:
        if incoming_mass is None:
            return df.withColumn("score", lit(base_score))
        return lookup_join(df, incoming_mass, ["a"], "left").withColumn(
            "score", base_score + zeroifnull("mass")
        )

    for _ in range(iterations):
        contributions = (
            with_score(transitions)
            .groupBy(col("b").alias("a"))
            .agg(expr("sum(score * share) AS mass"))
        )
        previous_mass, incoming_mass = incoming_mass, stage(
            contributions, total=zeroifnull(F.sum("mass"))
        )
        base_score = (1 - incoming_mass.measures["total"]) / num_nodes
        if previous_mass is not None:
            previous_mass.discard()
    return with_score(nodes.frame.selectExpr("node AS a")).selectExpr(
        "a AS node", "score"
    )


def find_local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, computed in memory from a 2 x N array of ``edges``."""
    roots = np.arange(num_nodes)
    while ((endpoint_roots := roots[edges])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield every node with the lowest-ranked node in its local component and that rank."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # The hash of a single 64-bit integer is collision-free, so ranks uniquely identify nodes.
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = find_local_components(len(ranks), endpoints.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _relabel_nodes(df: DataFrame, column: str, root_mapping: StagedTable) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from ``root_mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df.withColumn("follower", col(column)), root_mapping, ["follower"], "left"
    )
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)
