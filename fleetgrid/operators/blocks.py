"""Count each device's points per block of a grid over a bounding box.

Block indexes are computed arithmetically and counts are partially aggregated before the shuffle, so the
cost is O(points + blocks) rather than O(points * blocks). Empty blocks are generated last, in bounded-size
chunks called *strips*, so a box inflated by an outlier GPS fix is distributed across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    try_multiply,
    zeroifnull,
)

from fleetgrid.functions.columns import evaluate_once
from fleetgrid.functions.grid import Steps
from fleetgrid.operators.boxes import compute_bounding_boxes
from fleetgrid.operators.skew import lookup_join
from fleetgrid.session import get_shuffle_partitions
from fleetgrid.sources.scratch import StagedTable, stage

BLOCK_COLUMNS = ("device", "i", "j", "b_lon", "b_lat", "ct")
BLOCK_SCHEMA = (
    "device string, i bigint, j bigint, b_lon double, b_lat double, ct bigint"
)

_BLOCKS_PER_STRIP = 2048
_BLOCKS_PER_TASK = 1_000_000

# A strip spans this many whole grid columns, or part of one column if the column exceeds the strip size.
_COLUMNS_PER_STRIP_SQL = f"greatest({_BLOCKS_PER_STRIP} DIV greatest(n_lat, 1), 1)"


def compute_grid_shapes(boxes: DataFrame, steps: Steps) -> DataFrame:
    """Replace the upper corner of each box with ``n_lon`` and ``n_lat``, the number of grid edges per axis."""
    return boxes.withColumns(
        {f"n_{axis.name}": axis.edge_count() for axis in steps.axes}
    ).drop("hi_lon", "hi_lat")


def with_axis_edges(shapes: DataFrame, steps: Steps) -> DataFrame:
    """Add each grid's edge coordinates as the array columns ``lons`` and ``lats``."""
    return shapes.withColumns(
        {f"{axis.name}s": axis.edges("0", f"n_{axis.name}") for axis in steps.axes}
    )


def grid_size() -> Column:
    """Return the number of blocks in the row's grid, or null on 64-bit overflow."""
    return try_multiply("n_lon", "n_lat")


@dataclass(frozen=True)
class Grids:
    """Grid definitions, each with a ``grid`` ID, ``device``, ``lo_lon``, ``lo_lat``, ``n_lon`` and ``n_lat``."""

    shapes: StagedTable
    steps: Steps

    @classmethod
    def of(cls, shapes: DataFrame, steps: Steps) -> "Grids":
        """Stage grid shapes that already have IDs, recording their total and maximum block counts."""
        block_count = expr("double(n_lon) * n_lat")
        return cls(
            stage(
                shapes,
                blocks=zeroifnull(F.sum(block_count)),
                most_blocks=zeroifnull(F.max(block_count)),
            ),
            steps,
        )

    @classmethod
    def over(cls, boxes: DataFrame, steps: Steps) -> "Grids":
        """Build one grid per bounding box."""
        return cls.of(
            compute_grid_shapes(boxes, steps).withColumn(
                "grid", monotonically_increasing_id()
            ),
            steps,
        )

    @classmethod
    def around(cls, points: DataFrame, steps: Steps) -> "Grids":
        """Build one grid per device over the bounding box of its points."""
        return cls.over(compute_bounding_boxes(points), steps)

    def locate(self, points: DataFrame) -> DataFrame:
        """Join each point to its grid, with one row per containing block ``i``, ``j``, or null indexes if none."""
        key_size = "points" if "points" in self.shapes.frame.columns else None
        return (
            lookup_join(points, self.shapes, ["device"], key_size=key_size)
            .withColumns({axis.index: axis.nearest_edge() for axis in self.steps.axes})
            .withColumns(
                {
                    f"{axis.index}_offsets": axis.holding_offsets()
                    for axis in self.steps.axes
                }
            )
            .selectExpr(
                "*", "explode_outer(if(j_offsets IS NULL, NULL, i_offsets)) AS i_offset"
            )
            .selectExpr(
                "*", "explode_outer(if(i_offsets IS NULL, NULL, j_offsets)) AS j_offset"
            )
            .withColumns({"i": expr("i + i_offset"), "j": expr("j + j_offset")})
            .drop("i_offsets", "j_offsets", "i_offset", "j_offset")
        )

    def occupied(self, points: DataFrame) -> DataFrame:
        """Return the non-empty blocks with their edges and point count ``ct``. Assumes one grid per device."""
        return (
            self._with_edges(self._held(points))
            .groupBy(*BLOCK_COLUMNS[:-1])
            .agg(F.count("*").alias("ct"))
        )

    def count(self, points: DataFrame) -> DataFrame:
        """Return the non-empty blocks as ``grid``, ``n_lat``, ``i``, ``j`` and ``ct``, for use with :meth:`strips`."""
        return (
            self._held(points)
            .groupBy("grid", "n_lat", "i", "j")
            .agg(F.count("*").alias("ct"))
        )

    def strips(self, counts: DataFrame | None = None) -> DataFrame:
        """Split each grid into strips of ``n_i`` by ``n_j`` blocks, starting at block ``first_i``, ``first_j``.

        A grid with no blocks yields one empty strip. If ``counts`` is given, each strip also has the array ``cts``
        of block counts ordered by ``i``, then ``j``, with trailing zeros omitted.
        """
        strip_keys = ["grid", "first_i", "first_j"]
        edge_counts = {
            name: expr(f"if(least(n_lon, n_lat) = 0, 0, {name})")
            for name in ("n_lon", "n_lat")
        }
        strips = (
            self.shapes.frame.withColumns(edge_counts)
            .selectExpr(
                "*",
                f"explode(sequence(0, greatest(n_lon - 1, 0), {_COLUMNS_PER_STRIP_SQL})) AS first_i",
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, greatest(n_lat - 1, 0), {_BLOCKS_PER_STRIP})) AS first_j",
            )
            .repartition(self._tasks, *strip_keys)
            .withColumn(
                "n_i", expr(f"least({_COLUMNS_PER_STRIP_SQL}, n_lon - first_i)")
            )
            .withColumn("n_j", expr(f"least({_BLOCKS_PER_STRIP}, n_lat - first_j)"))
        )
        if counts is None:
            return strips
        sparse_counts = (
            counts.selectExpr(
                "*",
                f"i - i % {_COLUMNS_PER_STRIP_SQL} AS first_i",
                f"j - j % {_BLOCKS_PER_STRIP} AS first_j",
            )
            .repartition(self._tasks, *strip_keys)
            .groupBy(*strip_keys)
            .agg(
                expr(
                    "sort_array(collect_list(struct((i - first_i) * n_lat + j - first_j AS place, ct))) AS marks"
                )
            )
        )
        gap_sql = "int(mark.place - coalesce(get(marks, k - 1).place + 1, 0))"
        dense_counts_sql = f"flatten(transform(marks, (mark, k) -> concat(array_repeat(0L, {gap_sql}), array(mark.ct))))"
        return strips.join(sparse_counts.hint("merge"), strip_keys, "left").select(
            *strips.columns, evaluate_once(cts=dense_counts_sql)
        )

    def all_blocks(self, counts: DataFrame | None = None) -> DataFrame:
        """Return every block of every grid with its indexes and edges, plus ``ct`` if ``counts`` is given."""
        blocks = (
            self.strips(counts)
            .filter("n_i > 0")
            .selectExpr("*", "explode(sequence(0, n_i * n_j - 1)) AS place")
        )
        if counts is not None:
            blocks = blocks.selectExpr("*", "zeroifnull(get(cts, int(place))) AS ct")
        return self._with_edges(blocks.select("*", *indexes_in_strip()).drop("cts"))

    @property
    def _tasks(self) -> int:
        """Partition count for block generation. Spark would size it from the few pre-explode rows and use one task."""
        spark = self.shapes.frame.sparkSession
        target_partitions = max(
            int(self.shapes.measures["blocks"] / _BLOCKS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        return min(target_partitions, get_shuffle_partitions(spark))

    def _held(self, points: DataFrame) -> DataFrame:
        return self.locate(points.select("device", "lon", "lat")).filter(
            "i IS NOT NULL"
        )

    def _with_edges(self, blocks: DataFrame) -> DataFrame:
        return blocks.withColumns(
            {f"b_{axis.name}": axis.edge() for axis in self.steps.axes}
        )


def count_points_per_block(points: DataFrame, steps: Steps) -> DataFrame:
    """Count the points in each non-empty block of each device's grid, without materializing the full grid."""
    return Grids.around(points, steps).occupied(points)


def indexes_in_strip() -> list[Column]:
    """Return the indexes ``i`` and ``j`` of the block at offset ``place`` in the row's strip."""
    return [expr("first_i + place DIV n_j AS i"), expr("first_j + place % n_j AS j")]
