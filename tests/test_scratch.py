"""Tests that staged tables are written to the checkpoint directory, report metrics and are the only data cleaned up."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgrid.session import temporary_settings, run_concurrently
from fleetgrid.sources.scratch import scratch_scope, stage


def test_stage_writes_to_checkpoint_dir_and_collects_metrics(spark):
    staged = stage(spark.range(10), top=F.max("id"))
    assert Path(staged.folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (staged.rows, staged.measures, staged.frame.count()) == (10, {"top": 9}, 10)


def test_large_highly_compressible_table_is_not_broadcastable(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert stage(spark.range(1000)).is_broadcastable
        assert not stage(
            spark.range(1000).selectExpr("array(struct(repeat('x', 1000))) AS wide")
        ).is_broadcastable


def test_scratch_scope_cleans_up_only_its_own_directories_on_failure(spark):
    outside = stage(spark.range(1))
    with pytest.raises(KeyError), scratch_scope():
        inside = stage(spark.range(1))
        raise KeyError
    assert outside.folder.exists() and not inside.folder.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
