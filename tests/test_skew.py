"""Test that a hot key holding a third of all rows is spread across tasks without changing results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from fleetgrid.operators.overlap import find_similar_footprints
from fleetgrid.operators.profiles import find_nearest_profiles
from fleetgrid.operators.ranking import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    compute_order_statistics,
)
from fleetgrid.operators.sequences import (
    Sequences,
    at_end,
    at_start,
    greatest_before,
    group_total,
    last_non_null,
    next_non_null,
    preceding_sum,
)
from fleetgrid.operators.skew import MIN_SHARE_SETTING, HotKeys, lookup_join
from fleetgrid.session import temporary_settings
from fleetgrid.sources.scratch import stage
from tests.support import frame, to_sorted_rows

NUM_ROWS = 30_000
NUM_TASKS = 16


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SHARE_SETTING: "400",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(
    params=["pmod(hash(id), 5000)", "0"], ids=["running clock", "stuck clock"]
)
def flooded(spark, many_tasks, request):
    return spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id",
        "if(id % 3 = 0, 'flooder', string(id % 500)) AS device",
        f"{request.param} AS clock",
        "if(id % 1013 = 0, id, NULL) AS rare",
    )


def device_track_window():
    return Window.partitionBy("device").orderBy("clock", "id")


def max_partition_rows(df):
    return max(
        Counter(
            row[-1] for row in df.select("*", spark_partition_id()).collect()
        ).values()
    )


def test_with_previous_matches_lag_and_balances_partitions(flooded):
    lagged_df = (
        Sequences.of(flooded, ["device"], ["clock", "id"]).with_previous("id").rows
    )
    expected_df = flooded.select("id", lag("id").over(device_track_window()))
    assert to_sorted_rows(
        lagged_df.selectExpr("id", "before.id AS earlier")
    ) == to_sorted_rows(expected_df)
    assert max_partition_rows(lagged_df) < 2 * NUM_ROWS / NUM_TASKS


def test_annotate_matches_window_functions_across_slices(flooded):
    sparse_col, one = col("rare"), lit(1)
    annotated = Sequences.of(flooded, ["device"], ["clock", "id"]).annotate(
        a=last_non_null(sparse_col),
        b=next_non_null(sparse_col),
        c=preceding_sum(one),
        d=greatest_before(sparse_col),
        e=group_total(one),
    )
    preceding_window = device_track_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = flooded.select(
        "*",
        last(sparse_col, ignorenulls=True).over(preceding_window),
        expr("lead(rare) IGNORE NULLS").over(device_track_window()),
        row_number().over(device_track_window()) - 1,
        F.max(sparse_col).over(preceding_window),
        count("*").over(Window.partitionBy("device")),
    )
    assert annotated.any_split and to_sorted_rows(annotated.rows) == to_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("one_in", [2, 1013])
def test_subsequences_match_filtered_lag_across_empty_slices(flooded, one_in):
    is_member = col("id") % one_in == 0
    lagged_df = Sequences.of(flooded, ["device"], ["clock", "id"]).staged_subsequences(
        is_member
    )
    expected_df = flooded.filter(is_member).select(
        "id", lag("id").over(device_track_window())
    )
    assert to_sorted_rows(
        lagged_df.selectExpr("id", "before.id AS earlier")
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize("one_in", [2, 1013])
def test_runs_are_merged_across_slices(flooded, one_in):
    sequences = Sequences.of(flooded, ["device"], ["clock", "id"]).with_previous("id")
    is_run_start = isnull("before") | (col("id") % one_in == 0)
    aggregations = {
        "first": (at_start, "id"),
        "last": (at_end, "id"),
        "length": (F.sum, lit(1)),
    }
    sort_key = struct("clock", "id")
    expected_df = (
        sequences.rows.withColumn(
            "run", count_if(is_run_start).over(device_track_window())
        )
        .groupBy("device", "run")
        .agg(min_by("id", sort_key), max_by("id", sort_key), count("*").alias("length"))
    )
    has_multiple_rows = col("length") > 1
    assert to_sorted_rows(
        sequences.runs(is_run_start, has_multiple_rows, **aggregations)
    ) == to_sorted_rows(expected_df.filter(has_multiple_rows).drop("run"))


@pytest.mark.parametrize(
    ("how", "key_size"),
    [("inner", "count"), ("left", None), ("semi", None), ("anti", None)],
)
def test_salted_join_matches_plain_join_and_balances_partitions(flooded, how, key_size):
    lookup = stage(flooded.filter("device != '7'").groupBy("device").count())
    joined_df = lookup_join(flooded, lookup, ["device"], how, key_size)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        flooded.join(lookup.frame, "device", how)
    )
    assert max_partition_rows(joined_df) < 2 * NUM_ROWS / NUM_TASKS


@pytest.mark.parametrize(
    ("threshold", "strategy"),
    [("1m", "BroadcastHashJoin"), ("1k", "ShuffledHashJoin"), ("1", "SortMergeJoin")],
)
def test_lookup_size_determines_join_strategy(
    spark, flooded, capsys, threshold, strategy
):
    lookup = stage(flooded.groupBy("device").count())
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(flooded, lookup, ["device"], key_size="count")
        joined_df.explain(mode="formatted")
        assert f"{strategy} Inner" in capsys.readouterr().out
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            flooded.join(lookup.frame, "device")
        )


def test_uniform_distribution_has_no_hot_keys(spark, many_tasks):
    assert (
        HotKeys.sampled(
            spark.range(NUM_ROWS).selectExpr("id % 500 AS device"), ["device"]
        )
        is None
    )


def test_medians_handle_hot_keys_and_ties(spark, as_at_scale):
    rng = random.Random(0)
    groups = {
        "hot": [rng.random() for _ in range(900)],
        "tied": [1.0] * 400 + [2.0] * 400,
        "single": [7.0],
    }
    df = frame(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, v double",
    )
    expected = [
        (name, sorted(values)[(len(values) - 1) // 2], sorted(values)[len(values) // 2])
        for name, values in groups.items()
    ]
    assert to_sorted_rows(
        compute_order_statistics(
            df, ["name"], "v", lower=LOWER_MEDIAN, upper=UPPER_MEDIAN
        )
    ) == sorted(expected)


def test_similarity_join_finds_all_pairs_with_many_identical_footprints(
    spark, as_at_scale
):
    rng = random.Random(0)
    footprints = [set(range(10))] * 40 + [set(range(1, 11))] * 3
    footprints += [set(rng.sample(range(16), rng.randint(4, 16))) for _ in range(40)]
    rows = [
        (footprint_id, x, 0)
        for footprint_id, cells in enumerate(footprints)
        for x in cells
    ]
    pairs_df = find_similar_footprints(
        stage(frame(spark, rows, "holder int, x bigint, y bigint")),
        Fraction(3, 5),
        min_size=5,
    )
    assert to_sorted_rows(
        pairs_df.selectExpr("least(a, b)", "greatest(a, b)", "shared", "combined")
    ) == [
        (a, b, len(cells_a & cells_b), len(cells_a | cells_b))
        for (a, cells_a), (b, cells_b) in combinations(enumerate(footprints), 2)
        if min(len(cells_a), len(cells_b)) >= 5
        and 5 * len(cells_a & cells_b) >= 3 * len(cells_a | cells_b)
    ]


def test_nearest_profiles_are_unchanged_by_hot_key_splitting(spark, request):
    rng = random.Random(0)
    rows = [
        (str(device), x, 0, 40 if x == 0 else rng.randint(1, 9))
        for device in range(150)
        for x in range(6)
    ]
    counts_df = frame(spark, rows, "device string, x bigint, y bigint, count bigint")
    unsplit_rows = to_sorted_rows(
        find_nearest_profiles(counts_df, limit=3, orderings=2).drop("cosine")
    )
    request.getfixturevalue("as_at_scale")
    assert (
        to_sorted_rows(
            find_nearest_profiles(counts_df, limit=3, orderings=2).drop("cosine")
        )
        == unsplit_rows
    )
