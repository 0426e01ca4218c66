"""Test that table writes are idempotent, recover from interruptions and rewrite only affected data."""

import pytest
from pyspark.sql.functions import col

from fleetgrid import schemas
from fleetgrid.functions.grid import Steps
from fleetgrid.operators.blocks import count_points_per_block
from fleetgrid.operators.fixes import (
    FIX_DEDUP_KEYS,
    flat_fixes,
    nested_fixes,
    timed_points,
)
from fleetgrid.plans.incremental import BlockCounts, DailyCounts, DeviceBoxes
from fleetgrid.plans.storage import pack_by_hour, purge_collection_copy
from fleetgrid.sources import loads
from fleetgrid.sources.loads import UpsertTable
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader
from tests.support import (
    at,
    get_file_mtimes,
    make_flat_document,
    frame,
    to_sorted_rows,
    stopped_while_writing,
)

DAY = 86_400
SECOND_LOAD_CHANGES_PATH = "generation=0/changes/load=2"
FIRST_LOAD_FIXES = [
    (code, lon, lon) for code in ("kept", "updated", "regridded") for lon in (5.0, 6.2)
]
SECOND_LOAD_FIXES = [
    ("updated", 5.1, 5.1),
    ("regridded", 4.3, 5.0),
    ("added", 8.0, 8.0),
    ("added", 8.1, 8.1),
]


def make_documents_df(spark, fixes):
    return frame(
        spark,
        [make_flat_document(doc_id, *fix) for doc_id, fix in enumerate(fixes)],
        schemas.FLAT_DOCUMENTS,
    )


def make_fixes_df(spark, fixes):
    return flat_fixes(make_documents_df(spark, fixes))


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, work):
    table = UpsertTable(work, "key int, value int", ["key"], snapshot_every=2)
    expected = {}
    assert to_sorted_rows(table.read()) == []
    for load, keys in enumerate([[1, 2], [2, 3], [], [1], [4]]):
        table.upsert(
            2 * load, frame(spark, [(key, load) for key in keys], table.schema)
        )
        expected |= dict.fromkeys(keys, load)
        assert to_sorted_rows(table.read()) == sorted(expected.items())
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(1, frame(spark, [], table.schema))


def corrupt_files(paths):
    """Overwrite files with invalid Parquet data so that any job reading them fails."""
    assert paths
    for path in paths:
        path.write_text("not parquet")


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_failed_replace_preserves_existing_collection(spark, tmp_path, format):
    store = Store(format, {"path": str(tmp_path / "collection")})
    original_df = store.replace(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        store.replace(
            spark.range(1000, numPartitions=4).selectExpr(
                "if(id = 900, raise_error('halfway'), id) AS id"
            )
        )
    assert to_sorted_rows(store.replace(original_df.filter("id > 0"))) == [(1,), (2,)]


def test_directory_count_stays_bounded_as_loads_accumulate(spark, work, tmp_path):
    dir_counts = []
    for load in range(24):
        table = UpsertTable(work, "key int, value int", ["key"], snapshot_every=3)
        table.upsert(load, spark.sql(f"SELECT {load % 2} AS key, {load} AS value"))
        dir_counts.append(sum(path.is_dir() for path in tmp_path.rglob("*")))
    assert dir_counts[-3:] == dir_counts[6:9]
    table.upsert(5, spark.sql("SELECT 0 AS key, -1 AS value"))
    assert to_sorted_rows(table.read()) == [(0, 22), (1, 23)] and table.loads() == list(
        range(24)
    )


def test_generations_from_previous_run_are_not_read_or_deleted(
    spark, work, tmp_path, monkeypatch
):
    table = UpsertTable(work, "key int", ["key"], snapshot_every=1)
    table.upsert(0, spark.sql("SELECT 0 AS key"))
    corrupt_files(old_files := list((tmp_path / "generation=0").rglob("*.parquet")))
    monkeypatch.setattr(loads, "_own_generations", {})
    for load in range(1, 5):
        table.upsert(load, spark.sql(f"SELECT {load} AS key"))
    assert table.read().count() == 5 and all(path.exists() for path in old_files)


def test_refresh_reads_only_affected_device_buckets(spark, work, tmp_path):
    counts = BlockCounts(work, Steps(0.5, 0.5))
    steps = Steps(0.5, 0.5)
    counts.refresh(1, make_fixes_df(spark, FIRST_LOAD_FIXES))
    bucket = (
        spark.read.parquet(f"{work.path}/points")
        .filter("device = 'kept'")
        .first()
        .bucket
    )
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob(f"bucket={bucket}/*.parquet")
    }
    corrupt_files(original_contents)
    counts.refresh(2, make_fixes_df(spark, SECOND_LOAD_FIXES))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert to_sorted_rows(counts.read().drop("change_kind")) == to_sorted_rows(
        count_points_per_block(
            make_fixes_df(spark, FIRST_LOAD_FIXES + SECOND_LOAD_FIXES), steps
        )
    )


def test_superseded_blocks_are_not_read_after_snapshot(spark, work, tmp_path):
    counts = BlockCounts(work, Steps(0.5, 0.5), snapshot_every=2)
    steps = Steps(0.5, 0.5)
    counts.refresh(1, make_fixes_df(spark, FIRST_LOAD_FIXES))
    counts.refresh(2, make_fixes_df(spark, SECOND_LOAD_FIXES))
    corrupt_files(list(tmp_path.glob("blocks-*/generation=0/**/*.parquet")))
    counts.refresh(3, make_fixes_df(spark, SECOND_LOAD_FIXES))
    expected_df = count_points_per_block(
        make_fixes_df(spark, FIRST_LOAD_FIXES + 2 * SECOND_LOAD_FIXES), steps
    )
    assert to_sorted_rows(counts.read().drop("change_kind")) == to_sorted_rows(
        expected_df
    )


def test_merge_is_atomic_and_idempotent(spark, work):
    boxes = DeviceBoxes(work)
    boxes.merge(1, make_fixes_df(spark, FIRST_LOAD_FIXES))
    rows_before = to_sorted_rows(boxes.read())
    with stopped_while_writing("load=2"):
        boxes.merge(2, make_fixes_df(spark, SECOND_LOAD_FIXES))
    assert to_sorted_rows(boxes.read()) == rows_before
    for load, fixes in (
        (2, SECOND_LOAD_FIXES),
        (2, SECOND_LOAD_FIXES),
        (1, FIRST_LOAD_FIXES),
    ):
        boxes.merge(load, make_fixes_df(spark, fixes))
    assert to_sorted_rows(boxes.read()) == [
        ("added", 8.0, 8.0, 8.1, 8.1, 2, 2),
        ("kept", 5.0, 5.0, 6.2, 6.2, 2, 1),
        ("regridded", 4.3, 5.0, 6.2, 6.2, 3, 2),
        ("updated", 5.0, 5.0, 6.2, 6.2, 3, 2),
    ]


def test_refresh_is_atomic_and_rewrites_only_affected_devices(spark, work):
    steps = Steps(0.5, 0.5)
    counts = BlockCounts(work, steps)
    counts.refresh(1, make_fixes_df(spark, FIRST_LOAD_FIXES))
    rows_before = to_sorted_rows(counts.read())
    for folder in (
        "points/load=2",
        f"blocks-0.5-0.5-16/{SECOND_LOAD_CHANGES_PATH}",
        f"boxes/{SECOND_LOAD_CHANGES_PATH}",
    ):
        with stopped_while_writing(folder):
            counts.refresh(2, make_fixes_df(spark, SECOND_LOAD_FIXES))
        assert to_sorted_rows(counts.read()) == rows_before
    for _ in range(2):
        counts.refresh(2, make_fixes_df(spark, SECOND_LOAD_FIXES))

    expected_df = count_points_per_block(
        make_fixes_df(spark, FIRST_LOAD_FIXES + SECOND_LOAD_FIXES), steps
    )
    assert to_sorted_rows(counts.read()) == to_sorted_rows(
        expected_df.withColumn("change_kind", col("device"))
    )
    assert (
        spark.read.parquet(f"{work.path}/blocks-0.5-0.5-16/{SECOND_LOAD_CHANGES_PATH}")
        .filter("device = 'kept'")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="other steps"):
        BlockCounts(work, Steps(1, 1))


def test_backfill_reads_and_rewrites_only_affected_date_partitions(
    spark, work, tmp_path
):
    counts = DailyCounts(work)
    late_df = make_fixes_df(spark, [("a", 5.0, 5.0, DAY, 2 * DAY)])
    counts.backfill(1, make_fixes_df(spark, [("a", 5.0, 5.0, 0), ("a", 5.0, 5.0, DAY)]))
    mtimes_before = get_file_mtimes(tmp_path / "counts" / "fix_date=2025-03-03")
    corrupt_files(list(tmp_path.glob("contributions/**/fix_date=2025-03-03/*.parquet")))
    for folder in ("load=2", "counts"):
        with stopped_while_writing(folder):
            counts.backfill(2, late_df)
    counts.backfill(2, late_df)
    assert to_sorted_rows(counts.read()) == [
        (at(0).date(), "a", 500, 500, 1, 0),
        (at(DAY).date(), "a", 500, 500, 2, 1),
    ]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "counts" / "fix_date=2025-03-03")
        == mtimes_before
    )


def test_purge_recovers_from_interruption_and_is_idempotent(spark, work):
    documents_df = make_documents_df(
        spark, [(code, 5.0, 5.0) for code in ("gone", "gone", "gone ", None)]
    )
    retired_codes = stage(
        frame(spark, [("gone", True)], "devicecode string, retired boolean")
    )
    with stopped_while_writing("copy"):
        purge_collection_copy(documents_df, work / "copy", retired_codes)
    for _ in range(2):
        purge_collection_copy(documents_df, work / "copy", retired_codes)
        assert (
            to_sorted_rows(spark.read.parquet(f"{work.path}/copy").drop("part"))
            == to_sorted_rows(documents_df)[2:]
        )


def test_purge_rewrites_only_partitions_with_retired_codes(spark, work, tmp_path):
    documents_df = spark.range(6, numPartitions=3).selectExpr(
        "id", "if(id < 3, 'kept', 'gone') AS devicecode"
    )
    retired_df = frame(spark, [("gone", True)], "devicecode string, retired boolean")
    purge_collection_copy(documents_df, work / "copy", stage(retired_df.limit(0)))
    mtimes_before = get_file_mtimes(tmp_path / "copy" / "part=0")
    report_df = purge_collection_copy(documents_df, work / "copy", stage(retired_df))
    assert to_sorted_rows(report_df) == [("gone", True, 3, 0), ("kept", False, 3, 3)]
    assert (
        mtimes_before and get_file_mtimes(tmp_path / "copy" / "part=0") == mtimes_before
    )


def test_pack_by_hour_preserves_order_across_slices_with_tied_timestamps(
    spark, as_at_scale, tmp_path
):
    fixes_df = make_fixes_df(spark, [("stuck", 5.0 + i, 5.0) for i in range(300)])
    (document,) = pack_by_hour(
        fixes_df, Store.parquet(tmp_path / "nested"), Store.parquet(tmp_path / "bad")
    ).collect()
    assert [fix.gps.coordinates[0] for fix in document.data] == [
        5.0 + i for i in range(300)
    ]


def test_pack_and_flatten_round_trip(spark, odd_dir, tmp_path):
    fixes_df = TableReader(spark, odd_dir).flat_fixes()
    target = Store.parquet(tmp_path / "nested")
    pack_by_hour(fixes_df, target, Store.parquet(tmp_path / "quarantine"))
    flattened_df = nested_fixes(target.read(spark, schemas.NESTED_DOCUMENTS))
    assert to_sorted_rows(flattened_df.select(*FIX_DEDUP_KEYS)) == to_sorted_rows(
        timed_points(fixes_df).select(*FIX_DEDUP_KEYS)
    )
    assert (
        flattened_df.count() + spark.read.parquet(str(tmp_path / "quarantine")).count()
        == fixes_df.count()
    )
