"""Tests that results and metrics are unchanged when tasks fail and are retried."""

from pyspark import TaskContext

from fleetgrid.operators.blocks import count_points_per_block
from fleetgrid.operators.fixes import points, track_points
from fleetgrid.operators.tracks import trips
from fleetgrid.plans.block_counts import STREET_STEPS
from fleetgrid.plans.block_counts_sql import BLOCK_COUNT_SPARSE
from fleetgrid.plans.movement_sql import DEVICE_TRIPS
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader
from tests.support import assert_same_rows, connect_duckdb


def inject_task_failures(df):
    """Return the same rows, but make each task that reads them fail its first attempt after emitting them."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_staged_table_writes_and_counts_each_row_exactly_once(spark):
    staged = stage(inject_task_failures(spark.range(50_000, numPartitions=2)))
    assert staged.rows == staged.frame.count() == 50_000


def test_salted_count_is_correct_after_task_retries(spark, odd_dir, as_at_scale):
    blocks_df = count_points_per_block(
        points(inject_task_failures(TableReader(spark, odd_dir).flat_fixes())),
        STREET_STEPS,
    )
    assert_same_rows(
        blocks_df, connect_duckdb(odd_dir).sql(BLOCK_COUNT_SPARSE).to_arrow_table()
    )


def test_sliced_tracks_are_correct_after_task_retries(spark, odd_dir, as_at_scale):
    trips_df = trips(
        track_points(inject_task_failures(TableReader(spark, odd_dir).flat_fixes()))
    ).drop("origin", "destination")
    assert_same_rows(
        trips_df, connect_duckdb(odd_dir).sql(DEVICE_TRIPS).to_arrow_table()
    )
