"""Skew-tolerant window computations over ordered groups of any size.

A plain window sorts a whole group in one task, so a single high-volume tracker becomes a bottleneck. Here a hot
group is range-partitioned into consecutive *slices*, each ending with a sampled boundary row (``_is_fence``).
This keeps the slices balanced however the rows are distributed over time, even when a device clock is stuck.
Each slice is windowed independently. A row's predecessor is always available, since each boundary row is copied
into the next slice; anything that looks further uses a one-row summary of each slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from fleetgrid.operators.skew import HotKeys
from fleetgrid.sources.scratch import stage

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class _NearestNonNull:
    """The nearest non-null value before or after a row."""

    value: Column
    look_ahead: bool

    def over(self, name: str, window: WindowSpec) -> Column:
        return expr(
            f"{'lead' if self.look_ahead else 'lag'}({name}) IGNORE NULLS"
        ).over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return (min_by if self.look_ahead else max_by)(
            name, when(isnotnull(name), sort_key)
        )

    def merge(self, in_slice: Column, cross_slice: Column) -> Column:
        return coalesce(in_slice, cross_slice)


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate over the window frame from a group's first row to the offset ``until`` from the current row."""

    value: Column
    aggregate: Aggregate
    merge: Callable[[Column, Column], Column]
    if_none: int | None = None
    until: int = -1

    def over(self, name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.until)
        return coalesce(self.aggregate(name).over(frame), lit(self.if_none))

    def summary(self, name: str, sort_key: Column) -> Column:
        return self.aggregate(name)


def last_non_null(value: Column) -> _NearestNonNull:
    """Find the last non-null ``value`` among the preceding rows of the group."""
    return _NearestNonNull(value, look_ahead=False)


def next_non_null(value: Column) -> _NearestNonNull:
    """Find the first non-null ``value`` among the following rows of the group."""
    return _NearestNonNull(value, look_ahead=True)


def preceding_sum(value: Column) -> _RunningAggregate:
    """Sum ``value`` over the preceding rows of the group; 0 for the first row."""
    return _RunningAggregate(
        value,
        F.sum,
        lambda in_slice, cross_slice: in_slice + zeroifnull(cross_slice),
        if_none=0,
    )


def group_total(value: Column) -> _RunningAggregate:
    """Sum ``value`` over the whole group."""
    return _RunningAggregate(
        value,
        F.sum,
        lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
        until=Window.unboundedFollowing,
    )


def least_before(value: Column) -> _RunningAggregate:
    """Find the minimum ``value`` among the preceding rows of the group; null for the first row."""
    return _RunningAggregate(value, F.min, least)


def greatest_before(value: Column) -> _RunningAggregate:
    """Find the maximum ``value`` among the preceding rows of the group; null for the first row."""
    return _RunningAggregate(value, F.max, greatest)


def at_start(value: Column | str) -> Column:
    """Return ``value`` from the first row of a run; an aggregate for :meth:`Sequences.runs`."""
    return min_by(value, "_place")


def at_end(value: Column | str) -> Column:
    """Return ``value`` from the last row of a run; an aggregate for :meth:`Sequences.runs`."""
    return max_by(value, "_place")


@dataclass(frozen=True)
class Sequences:
    """Grouped and ordered rows, with hot groups split into slices. Create instances with :meth:`of`."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    any_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Sequences":
        """Group ``df`` by ``group_cols`` and order each group by the non-null ``order_cols``, ascending.

        The input is sampled eagerly and read again later, so it must not change in between.
        """
        hot_keys = HotKeys.sampled(df, group_cols, order_cols)
        if hot_keys is None:
            sliced = df.selectExpr(
                "*", "false AS _is_split", "0 AS _slice", "false AS _is_fence"
            )
        else:
            sliced = _slice_at_boundaries(df, hot_keys, order_cols)
        return cls(
            sliced, tuple(group_cols), tuple(order_cols), any_split=hot_keys is not None
        )

    @property
    def rows(self) -> DataFrame:
        """The annotated rows, without the internal slicing columns."""
        return self.sliced.drop("_is_split", "_slice", "_is_fence")

    @property
    def slice_keys(self) -> list[str]:
        """The columns of ``sliced`` that identify a slice; the last one is the slice's index within its group."""
        return [*self.group, "_slice"]

    @property
    def slice_window(self) -> WindowSpec:
        """The window over the ordered rows of one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def with_previous(self, *columns: str) -> "Sequences":
        """Add ``before``, a struct of ``columns`` from the previous row, or null for the first row of a group.

        The sort key must be unique within each group.
        """
        previous_row = lag(struct(*columns)).over(self.slice_window)
        if not self.any_split:
            return replace(self, sliced=self.sliced.withColumn("before", previous_row))
        lagged = (
            self.sliced.selectExpr(
                "*", "explode(if(_is_fence, array(0, 1), array(0))) AS _copy"
            )
            .withColumn("_slice", expr("_slice + _copy"))
            .withColumn("before", previous_row)
        )
        return replace(self, sliced=lagged.filter("_copy = 0").drop("_copy"))

    def staged_subsequences(self, condition: Column, *columns: str) -> DataFrame:
        """Stage the rows that match ``condition``, each with the previous matching row as the struct ``before``.

        The result keeps the group columns, the order columns and the SQL expressions in ``columns``. Only the
        first and last rows of each slice are reshuffled, to fill in ``before`` across slice boundaries.
        """
        filtered = self.sliced.filter(condition).selectExpr(
            *self.slice_keys, "_is_split", *self.order, *columns
        )
        previous_row = lag(
            struct(*filtered.drop(*self.slice_keys, "_is_split").columns)
        )
        is_last = isnull(lead(self.order[0]).over(self.slice_window))
        df = stage(
            filtered.withColumns(
                {"before": previous_row.over(self.slice_window), "_is_last": is_last}
            )
        ).frame
        if self.any_split:
            df = df.withColumn("_opens_slice", expr("_is_split AND before IS NULL"))
            slice_ends = df.filter("_opens_slice OR (_is_split AND _is_last)")
            lagged = slice_ends.withColumn(
                "before",
                previous_row.over(Window.partitionBy(*self.group).orderBy(*self.order)),
            )
            df = df.filter("NOT _opens_slice").unionByName(
                lagged.filter("_opens_slice")
            )
        return df.drop("_slice", "_is_split", "_is_last", "_opens_slice")

    def annotate(
        self, **window_funcs: _NearestNonNull | _RunningAggregate
    ) -> "Sequences":
        """Add a column for each named window function, such as :func:`preceding_sum` or :func:`last_non_null`."""
        inputs = self.sliced.withColumns(
            {name: func.value for name, func in window_funcs.items()}
        )
        windowed = inputs.withColumns(
            {
                name: func.over(name, self.slice_window)
                for name, func in window_funcs.items()
            }
        )
        if not self.any_split:
            return replace(self, sliced=windowed)

        sort_key = struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.group).orderBy("_slice")
        cross_slice = struct(
            *[
                func.over(name, cross_slice_window).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        # One row per slice of a hot key, so this broadcast has the same size bound as the hot key table.
        summaries = (
            inputs.filter("_is_split")
            .groupBy(*self.slice_keys)
            .agg(
                *[
                    func.summary(name, sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(*self.slice_keys, cross_slice.alias("_beyond"))
        )
        merged_cols = {
            name: func.merge(col(name), col("_beyond")[name])
            for name, func in window_funcs.items()
        }
        joined = windowed.join(broadcast(summaries), self.slice_keys, "left")
        return replace(
            self, sliced=joined.withColumns(merged_cols).select(*windowed.columns)
        )

    def runs(
        self,
        starts: Column,
        keep: Column,
        **aggregations: tuple[Aggregate, Column | str],
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into one row with the group columns, then filter by ``keep``.

        ``starts`` is true for the first row of each run. Each aggregation is a pair of an aggregate function
        (``F.sum``, ``F.min``, ``F.max``, :func:`at_start` or :func:`at_end`) and the value to aggregate.
        """
        running_window = self.slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_aggs = (
            self.sliced.withColumns(
                {
                    "_piece": count_if(starts).over(running_window),
                    "_place": row_number().over(running_window),
                }
            )
            .groupBy(*self.slice_keys, "_piece")
            .agg(
                expr("_piece = 0 OR bool_or(_is_fence) AS _is_cut"),
                *[
                    aggregate(value).alias(name)
                    for name, (aggregate, value) in aggregations.items()
                ],
            )
        )
        if self.any_split:
            # Piece 0 continues a run from an earlier slice, and the piece with the boundary row may continue in a later
            # one. Only these partial runs are merged across slices; complete runs stay partitioned by slice (`_lane`).
            merge_window = Window.partitionBy(*self.group, "_lane").orderBy(
                "_slice", "_piece"
            )
            run_aggs = (
                run_aggs.filter(col("_is_cut") | keep)
                .selectExpr("*", "if(_is_cut, -1, _slice) AS _lane", "_slice AS _place")
                .withColumn("_run", expr("count_if(_piece > 0)").over(merge_window))
                .groupBy(*self.group, "_lane", "_run")
                .agg(
                    *[
                        aggregate(name).alias(name)
                        for name, (aggregate, _) in aggregations.items()
                    ]
                )
            )
        return run_aggs.filter(keep).select(*self.group, *aggregations)


def _slice_at_boundaries(
    df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index by binary search over its group's sampled boundaries."""
    sort_key_sql = f"struct({', '.join(order_cols)}) AS _own"
    sliced = hot_keys.attach(df).selectExpr(
        "*", sort_key_sql, "_parts IS NOT NULL AS _is_split", "0 AS _slice"
    )
    for bit in reversed(range((hot_keys.most_parts - 1).bit_length())):
        candidate = f"_slice | {1 << bit}"
        sliced = sliced.withColumn(
            "_slice", expr(f"if(get(_fences, {candidate}) < _own, {candidate}, _slice)")
        )
    is_boundary = expr("get(_fences, _slice + 1) <=> _own")
    return sliced.withColumn("_is_fence", is_boundary).drop("_own", "_parts", "_fences")
