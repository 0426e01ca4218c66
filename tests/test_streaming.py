"""Test that streaming results do not depend on micro-batch boundaries or restarts."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetgrid.operators.blocks import Grids
from fleetgrid.operators.fixes import points
from fleetgrid.operators.nearest import latest_positions
from fleetgrid.plans.block_counts import TOWN_STEPS
from fleetgrid.schemas import FLAT_DOCUMENTS, MAP_ZONES, NESTED_DOCUMENTS
from fleetgrid.session import temporary_settings
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TABLE_SCHEMAS, TableReader
from fleetgrid.streaming import alerts, intake, results_sql, tallies
from fleetgrid.streaming.job import ROCKSDB_STATE_CONFIG, await_all
from tests.support import (
    assert_same_rows,
    at,
    make_flat_document,
    frame,
    to_sorted_rows,
    connect_duckdb,
    make_nested_document,
    write_tables,
)

FLAT, NESTED = "device_data", "location_data"
EARLY_IDS_FILTER = "doc_id < 60"
EARLY_ARRIVALS_FILTER = "coalesce(received_at < TIMESTAMP '2025-03-09 07:00:00Z', true)"
EXPECTED_REJECTIONS = [(900, "no_arrival"), (901, "late"), (901, "late")]

# Job type -> (source tables, filter selecting the first of two batches, reference SQL).
JOBS = {
    intake.PointIngest: ([NESTED], EARLY_IDS_FILTER, results_sql.STREAM_POINT_INGEST),
    intake.CollectionMatch: (
        [FLAT, NESTED],
        EARLY_ARRIVALS_FILTER,
        results_sql.STREAM_MATCH_COLLECTIONS,
    ),
    tallies.LiveBlockCounts: (
        [NESTED],
        "doc_id % 2 = 0",
        results_sql.STREAM_BLOCK_COUNTS,
    ),
    tallies.LatestPositions: (
        [FLAT],
        f"NOT {EARLY_ARRIVALS_FILTER}",
        results_sql.STREAM_LATEST_POSITION,
    ),
    tallies.WindowHeatmap: (
        [FLAT],
        EARLY_ARRIVALS_FILTER,
        results_sql.STREAM_WINDOW_HEATMAP,
    ),
    tallies.ReportingSessions: (
        [FLAT],
        EARLY_ARRIVALS_FILTER,
        results_sql.STREAM_REPORTING_SESSIONS,
    ),
    alerts.BoxGrowth: ([FLAT], EARLY_IDS_FILTER, results_sql.STREAM_BOX_GROWTH),
    alerts.ZoneCrossings: (
        [FLAT],
        EARLY_ARRIVALS_FILTER,
        results_sql.STREAM_ZONE_CROSSINGS,
    ),
}


def deliver(df, source_dir, schema):
    df.write.mode("append").parquet(str(source_dir))
    return Store.parquet(source_dir).read_stream(df.sparkSession, schema)


def deliver_flat(spark, documents, source_dir):
    return deliver(frame(spark, documents, FLAT_DOCUMENTS), source_dir, FLAT_DOCUMENTS)


def run_reference_sql(query, tables_dir, **tables):
    return (
        connect_duckdb(write_tables(tables_dir, **tables)).sql(query).to_arrow_table()
    )


def make_edge_case_documents(seconds):
    """Return synthetic invalid and late documents, plus one valid fix duplicated under the same ID."""
    valid = make_flat_document(900, "odd", 5.0, 5.0, seconds)
    with_nulls = [
        valid | {field: None}
        for field in ("devicecode", "gps", "gps_time", "received_at")
    ]
    late = make_flat_document(901, "odd", 5.0, 5.0, seconds - 3601, delay=3601)
    return [valid, valid, late, late, *with_nulls, valid | {"gps": {"coordinates": []}}]


def bind_static_inputs(job_type, tables):
    if job_type is tallies.LiveBlockCounts:
        return partial(
            job_type, grids=Grids.around(points(tables.flat_fixes()), TOWN_STEPS)
        )
    if job_type is alerts.ZoneCrossings:
        return partial(
            job_type, sites=alerts.build_site_index(tables.read("map_zones"))
        )
    return job_type


def delete_last_commits(job_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_output_is_exactly_once_after_crash_before_commit(
    spark, odd_dir, work, tmp_path, job_type
):
    table_names, first_batch_filter, reference_sql = JOBS[job_type]
    tables = TableReader(spark, odd_dir)
    make_job = bind_static_inputs(job_type, tables)
    with temporary_settings(
        spark,
        ROCKSDB_STATE_CONFIG
        | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    ):
        for batch_filter in (first_batch_filter, f"NOT ({first_batch_filter})"):
            streams = [
                deliver(
                    tables.read(name).filter(batch_filter),
                    tmp_path / name,
                    TABLE_SCHEMAS[name],
                )
                for name in table_names
            ]
            make_job(*streams, work / "job").catch_up()
        delete_last_commits(tmp_path / "job")
        job = make_job(*streams, work / "job")
        job.finish()
    assert_same_rows(
        job.read(), connect_duckdb(odd_dir).sql(reference_sql).to_arrow_table()
    )
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_collection_match_emits_incrementally_without_state_operators(
    spark, work, tmp_path
):
    day = 24 * 3600
    # Each batch is (flat documents, nested uploads, expected new rows). Inputs are (doc_id, lon, arrival).
    batches = [
        ([(1, 5.0, 0), (2, 6.0, 0)], [], []),
        (
            [(3, 7.0, day)],
            [(1, 7.0, 0), (2, 5.0, day), (3, 6.0, day + 1)],
            [(1, "a", 2, 0), (3, "a", 1, 0)],
        ),
        ([(4, 8.0, 2 * day)], [(4, 9.0, 2 * day)], [(2, "a", None, None)]),
        (
            [(5, 9.0, 3 * day), (6, 4.0, 5 * day)],
            [(5, 3.0, 5 * day)],
            [(4, "a", None, None), (5, "a", 4, 0)],
        ),
    ]
    expected = []
    for flat, nested, new_rows in batches:
        documents = [
            make_flat_document(doc_id, "a", lon, 5.0, delay=arrival)
            for doc_id, lon, arrival in flat
        ]
        uploads = [
            make_nested_document(doc_id, "a", [(lon, 5.0)])
            | {"received_at": at(arrival)}
            for doc_id, lon, arrival in nested
        ]
        job = intake.CollectionMatch(
            deliver(
                frame(spark, documents, FLAT_DOCUMENTS), tmp_path / FLAT, FLAT_DOCUMENTS
            ),
            deliver(
                frame(spark, uploads, NESTED_DOCUMENTS),
                tmp_path / NESTED,
                NESTED_DOCUMENTS,
            ),
            work / "job",
        )
        job._arrivals = replace(job._arrivals, snapshot_every=1)
        await_all(queries := job.start(availableNow=True))
        assert not queries[0].lastProgress.stateOperators
        expected += new_rows
        assert to_sorted_rows(job.read()) == sorted(expected)
    assert to_sorted_rows(job._arrivals.versions().select("is_flat", "doc_id")) == [
        (False, 5),
        (True, 6),
    ]
    for _ in range(2):
        job.finish()
        assert to_sorted_rows(job.read()) == sorted([*expected, (6, "a", None, None)])


def test_heatmap_counts_points_and_devices_in_one_scan_per_batch(spark, work, tmp_path):
    batches = [
        [
            make_flat_document(doc_id, "a", 5.0, 5.0, seconds)
            for doc_id, seconds in enumerate([0, 1, 899, 900, 4500])
        ],
        [],
        [
            make_flat_document(5, "a", 5.0, 5.0, 901, 3600),
            make_flat_document(6, "", 6.0, 5.0, 4600),
            *make_edge_case_documents(4600),
        ],
    ]
    delivered_documents = []
    for documents in batches:
        job = tallies.WindowHeatmap(
            deliver_flat(spark, documents, tmp_path / "feed"), work / "job"
        )
        queries = dict(zip(job.writers(), job.start(availableNow=True)))
        await_all(list(queries.values()))
        assert sum(
            progress.numInputRows for progress in queries["windows"].recentProgress
        ) <= len(documents)
        delivered_documents += documents
        assert_same_rows(
            job.read(),
            run_reference_sql(
                results_sql.STREAM_WINDOW_HEATMAP,
                tmp_path,
                device_data=delivered_documents,
            ),
        )
    assert (
        to_sorted_rows(job.read_set_aside().select("doc_id", "reason"))
        == EXPECTED_REJECTIONS
    )


def test_heatmap_evicts_expired_visits_and_recovers_from_failure_between_writes(
    spark, work, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError("this failure is made up for the test")

    batches = [
        [
            make_flat_document(doc_id, "a", 5.0, 5.0, seconds)
            for doc_id, seconds in enumerate([0, 1, 29_700, 29_701, 36_000])
        ],
        [
            make_flat_document(5, "a", 5.0, 5.0, 32_400, delay=3600),
            make_flat_document(6, "b", 5.0, 5.0, 72_000),
        ],
    ]
    out_of_order = [make_flat_document(7, "c", 5.0, 5.0, 2)]
    for documents in [*batches, out_of_order]:
        job = tallies.WindowHeatmap(
            deliver_flat(spark, documents, tmp_path / "feed"), work / "job"
        )
        job._visits = replace(job._visits, snapshot_every=1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(tallies, "_window_counts", raise_interrupted)
            job.catch_up()
        job.catch_up()
    assert to_sorted_rows(job._visits.versions().select("device")) == [("b",), ("c",)]
    assert_same_rows(
        job.read(),
        run_reference_sql(
            results_sql.STREAM_WINDOW_HEATMAP, tmp_path, device_data=sum(batches, [])
        ),
    )


def test_site_membership_is_restored_from_crossings_only(
    spark, work, tmp_path, monkeypatch
):
    scanned_doc_ids = set()

    def spy_latest_positions(df):
        scanned_doc_ids.update(
            doc_id for (doc_id,) in to_sorted_rows(df.select("doc_id"))
        )
        return latest_positions(df)

    monkeypatch.setattr(alerts, "latest_positions", spy_latest_positions)
    zones = [
        (1, "yard", "site", 4.0, 4.0, 6.0, 6.0),
        (2, "depot", "site", 5.5, 4.0, 8.0, 6.0),
    ]
    sites = alerts.build_site_index(frame(spark, zones, MAP_ZONES))
    # The device enters both sites, leaves the yard, stays in the depot for two batches, leaves it and comes back.
    lons = [3.0, 5.0, 5.1, 5.6, 7.0, 7.1, 7.2, 7.3, 7.4, 9.0, 9.1, 9.2, 5.7]
    track = [
        make_flat_document(i, "a", lon, 5.0, 7200 * i) for i, lon in enumerate(lons)
    ]
    batches = [
        track[:1] + make_edge_case_documents(10) + track[1:7],
        [],
        track[7:9],
        track[9:12],
        track[12:],
    ]
    for documents in batches:
        job = alerts.ZoneCrossings(
            deliver_flat(spark, documents, tmp_path / "feed"), work / "job", sites
        )
        job.catch_up()
    job.finish()
    tables = {"device_data": sum(batches, []), "map_zones": zones}
    assert_same_rows(
        job.read(),
        run_reference_sql(results_sql.STREAM_ZONE_CROSSINGS, tmp_path, **tables),
    )
    assert (
        to_sorted_rows(job.read_set_aside().select("doc_id", "reason"))
        == EXPECTED_REJECTIONS
    )
    assert scanned_doc_ids == {1, 3, 4, 9, 900}


def test_deduplication_keeps_one_source_row_per_on_time_fix(spark, data_dir):
    on_time_rows = to_sorted_rows(
        connect_duckdb(data_dir).sql(results_sql.ON_TIME_COPIES).to_arrow_table()
    )
    deduplicated_rows = to_sorted_rows(intake.stream_dedupe_fixes(spark, data_dir))
    assert [row[:-1] for row in deduplicated_rows] == sorted(
        {row[:-1] for row in on_time_rows}
    )
    assert set(deduplicated_rows) <= set(on_time_rows)


def test_deduplication_resumes_from_snapshot_without_replaying_earlier_batches(
    spark, work, tmp_path
):
    resent_documents = [
        make_flat_document(2, "a", 5.0, 5.0, delay=3600),
        make_flat_document(3, "a", 6.0, 5.0, delay=3600),
    ]
    with temporary_settings(
        spark,
        ROCKSDB_STATE_CONFIG
        | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    ):
        for documents in (
            [make_flat_document(1, "a", 5.0, 5.0), *make_edge_case_documents(60)],
            [],
            resent_documents,
        ):
            job = intake.FixDeduplication(
                deliver_flat(spark, documents, tmp_path / "feed"), work / "job"
            )
            job.catch_up()
        state_dir = tmp_path / "job/checkpoints/fixes/state"
        assert list(state_dir.rglob("*.zip")) and not list(
            state_dir.rglob("*.changelog")
        )
        # Replay the last batch with changelog checkpointing, as a long-running job would.
        delete_last_commits(tmp_path / "job")
        job.run(availableNow=True)
        deliver_flat(spark, resent_documents, tmp_path / "feed")
        job.finish()
    assert to_sorted_rows(job.read().select("device", "lon", "doc_id")) == [
        ("a", 5.0, 1),
        ("a", 6.0, 3),
        ("odd", 5.0, 900),
    ]
    assert (
        to_sorted_rows(job.read_set_aside().select("doc_id", "reason"))
        == EXPECTED_REJECTIONS
    )


def test_sessions_merge_on_delayed_point_and_reject_late_or_future_points(
    spark, work, tmp_path
):
    batches = [
        [(1, 0, 0), (2, 1800, 0), (3, 30_000, -28_000)],
        [(4, 900, 3600), (5, 1000, 3601), (6, 20_000, 0)],
    ]
    for batch in batches:
        documents = [
            make_flat_document(doc_id, "a", 5.0, 5.0, seconds, delay)
            for doc_id, seconds, delay in batch
        ]
        stream_df = deliver(
            frame(spark, documents, FLAT_DOCUMENTS), tmp_path / "feed", FLAT_DOCUMENTS
        )
        job = tallies.ReportingSessions(stream_df, work / "job")
        job.catch_up()
    sessions_df = job.read().select("started_at", "ended_at", "points")
    assert to_sorted_rows(sessions_df) == [(at(0), at(1800), 3)]
    assert to_sorted_rows(job.read_set_aside().select("doc_id", "reason")) == [
        (3, "ahead"),
        (5, "late"),
    ]
    job.finish()
    assert to_sorted_rows(job.read().select("started_at", "points")) == [
        (at(0), 3),
        (at(20_000), 1),
    ]


def test_retrying_interrupted_finish_flushes_open_sessions_once(
    spark, work, tmp_path, monkeypatch
):
    def raise_interrupted():
        raise InterruptedError

    documents = [
        make_flat_document(1, "a", 5.0, 5.0, 0),
        make_flat_document(2, "a", 6.0, 7.0, 60),
    ]
    stream_df = deliver(
        frame(spark, documents, FLAT_DOCUMENTS), tmp_path / "feed", FLAT_DOCUMENTS
    )
    interrupted_job = tallies.ReportingSessions(stream_df, work / "job")
    monkeypatch.setattr(interrupted_job, "_flush", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted_job.finish()
    assert to_sorted_rows(interrupted_job.read()) == []
    for _ in range(2):
        job = tallies.ReportingSessions(stream_df, work / "job")
        job.finish()
        assert to_sorted_rows(job.read()) == [
            ("a", at(0), at(60), 2, 5.0, 5.0, 6.0, 7.0)
        ]
    assert to_sorted_rows(job.read_set_aside()) == []


def test_points_at_or_before_unix_epoch_are_not_dropped(spark, tmp_path):
    offsets = [-at(0).timestamp() - 10**9, -at(0).timestamp(), 0, 5000]
    tables = write_tables(
        tmp_path,
        device_data=[
            make_flat_document(doc_id, "a", 5.0, 5.0, seconds)
            for doc_id, seconds in enumerate(offsets)
        ],
    )
    assert intake.stream_dedupe_fixes(spark, tables).count() == 4
    for job in (
        intake.stream_match_collections,
        tallies.stream_reporting_sessions,
        tallies.stream_window_heatmap,
    ):
        expected = (
            connect_duckdb(tables)
            .sql(getattr(results_sql, job.__name__.upper()))
            .to_arrow_table()
        )
        assert_same_rows(job(spark, tables), expected)


def test_rejected_entries_are_quarantined(spark, work, tmp_path):
    uploads_df = frame(
        spark,
        [
            make_nested_document(1, "a", [(5.0, 5.0), (0.0, 0.0)]),
            make_nested_document(2, "a", []),
        ],
        NESTED_DOCUMENTS,
    )
    job = intake.PointIngest(
        deliver(uploads_df, tmp_path / "feed", NESTED_DOCUMENTS), work / "job"
    )
    job.catch_up()
    assert to_sorted_rows(job.read().select("doc_id", "pos")) == [(1, 0)]
    assert to_sorted_rows(job.read_quarantine().select("doc_id", "pos", "reason")) == [
        (1, 1, "zero_pair"),
        (2, 0, "no_data"),
    ]
