"""Shortest paths between map cells.

A road network has a diameter of thousands of links, so advancing one hop per Spark job would take thousands
of jobs. Instead, the map is partitioned into compact regions with a bounded number of links. Each task relaxes
the links of one region until convergence, so a job only has to propagate costs across region boundaries.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, getbit, lit, struct, xxhash64

from fleetgrid.functions.geo import encode_square_id, decode_square_id
from fleetgrid.operators.skew import lookup_join, hot_key_threshold
from fleetgrid.sources.scratch import StagedTable, stage

_TENTATIVE_COST_SCHEMA = "cell bigint, cost bigint, is_pending boolean"
_INFINITE_COST = np.iinfo(np.int64).max // 2

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_shortest_paths(
    links: DataFrame, starts: DataFrame, region_cells: int = 256
) -> DataFrame:
    """Return each ``cell`` reachable from ``starts`` with its minimum total path ``cost``.

    ``links`` are directed edges from cell ``a`` to cell ``b`` with a positive integer ``cost``.
    """
    links = stage(links)
    regions = stage(assign_cell_regions(links, region_cells))
    network = stage(
        lookup_join(links.frame.withColumnRenamed("a", "cell"), regions, ["cell"])
    ).frame
    links.discard()
    pending_count = count_if("is_pending")
    costs = stage(
        starts.selectExpr("cell", "0L AS cost", "true AS is_pending"),
        pending=pending_count,
    )
    while costs.measures["pending"]:
        entries = lookup_join(
            costs.frame.filter("is_pending"), regions, ["cell"]
        ).select("region", "cell", "cost")
        roads = network.join(entries.select("region").distinct(), "region", "semi")
        candidate_costs = (
            roads.groupBy("region")
            .cogroup(entries.groupBy("region"))
            .applyInArrow(_relax_region, _TENTATIVE_COST_SCHEMA)
        )
        # Ties go to the already expanded row, so only strict improvements stay pending.
        known_costs = costs.frame.withColumn("is_pending", lit(False))
        min_costs = (
            known_costs.unionByName(candidate_costs)
            .groupBy("cell")
            .agg(F.min(struct("cost", "is_pending")).alias("best"))
        )
        previous_costs = costs
        costs = stage(min_costs.select("cell", "best.*"), pending=pending_count)
        previous_costs.discard()
    return costs.frame.drop("is_pending")


def assign_cell_regions(links: StagedTable, region_cells: int) -> DataFrame:
    """Assign a ``region`` to each ``cell`` that has an outgoing link.

    Squares of ``region_cells`` by ``region_cells`` cells are split along a Z-order curve into chunks of at most
    one task's share of the links, so dense areas get many regions and sparse areas few.
    """
    x, y = decode_square_id("cell")
    square_id = encode_square_id(floor(x / region_cells), floor(y / region_cells))
    z_order = [
        getbit(coord, lit(bit))
        for bit in reversed(range(region_cells.bit_length()))
        for coord in (x, y)
    ]
    preceding_links = F.sum("count").over(
        Window.partitionBy(square_id).orderBy(*z_order)
    ) - col("count")
    chunk_id = floor(
        preceding_links / hot_key_threshold(links.frame.sparkSession, links.rows)
    )
    return (
        links.frame.groupBy(col("a").alias("cell"))
        .count()
        .select("cell", xxhash64(square_id, chunk_id).alias("region"))
    )


def _relax_region(roads: pa.Table, entries: pa.Table) -> pa.Table:
    """Compute minimum costs from a region's entry cells; cells with no outgoing link in the region are pending."""
    roads = roads.sort_by("cell")
    src, dst, cost = (roads[name].to_numpy() for name in ("cell", "b", "cost"))
    cells, cell_idx = np.unique(
        np.concatenate([src, dst, entries["cell"].to_numpy()]), return_inverse=True
    )
    src_idx, dst_idx, entry_idx = np.split(cell_idx, [len(src), 2 * len(src)])
    min_costs = np.full(len(cells), _INFINITE_COST)
    min_costs[entry_idx] = entries["cost"].to_numpy()
    link_offsets = np.searchsorted(src_idx, np.arange(len(cells) + 1))
    frontier = entry_idx
    while len(frontier):
        out_degrees = link_offsets[frontier + 1] - link_offsets[frontier]
        out_links = np.arange(out_degrees.sum()) + np.repeat(
            link_offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees
        )
        candidate_costs = min_costs[src_idx[out_links]] + cost[out_links]
        neighbours = dst_idx[out_links]
        frontier = np.unique(neighbours[candidate_costs < min_costs[neighbours]])
        np.minimum.at(min_costs, neighbours, candidate_costs)
    is_reachable = min_costs < _INFINITE_COST
    return pa.table(
        {
            "cell": cells[is_reachable],
            "cost": min_costs[is_reachable],
            "is_pending": ~np.isin(cells[is_reachable], src),
        }
    )
