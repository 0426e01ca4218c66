"""Test the CLI in-process, using the shared test SparkSession."""

import json
from pathlib import Path

import pytest

from fleetgrid.catalog import discover_standard_jobs
from fleetgrid.cli import main
from fleetgrid.functions.grid import Steps
from fleetgrid.plans.incremental import BlockCounts, DailyCounts, DeviceBoxes
from tests.support import (
    make_flat_document,
    read_sorted_lines,
    to_sorted_rows,
    make_nested_document,
    write_tables,
)

POSITIONS = [(5.0, 5.0), (5.6, 5.1)]


@pytest.fixture
def tables(spark, tmp_path):
    documents = [
        make_flat_document(doc_id, "a", *position)
        for doc_id, position in enumerate(POSITIONS)
    ]
    zones = [(1, "depot", "site", 4.9, 4.9, 5.1, 5.1)]
    uploads = [make_nested_document(1, "a", POSITIONS)]
    return write_tables(
        tmp_path / "tables",
        device_data=documents,
        location_data=uploads,
        map_zones=zones,
    )


@pytest.fixture
def run(tables, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command, *extra_args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *extra_args]
    )


def feed(tables, table_name):
    return json.dumps(
        {"format": "parquet", "path": tables, "pathGlobFilter": f"{table_name}.parquet"}
    )


@pytest.mark.parametrize(
    "command",
    [
        "count-nested --lat-step 0.25 --lon-step 0.5 --source @tables/location_data.parquet",
        "count-flat 0.5 0.25 --source @tables/device_data.parquet --zero-rule exact",
    ],
)
def test_count_commands_write_to_configured_store_and_clean_up_scratch_tables(
    spark, run, tmp_path, command
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    run(
        f"{command} --quarantine @bad --target",
        json.dumps({"format": "json", "path": f"{tmp_path}/out"}),
    )
    assert read_sorted_lines(tmp_path / "out") == [
        '{"device":"a","blocks":"[[[5.0, 5.0], 1], [[5.5, 5.0], 1]]"}'
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "steps",
    ["--lon-step 1", "--lon-step 1 --lat-step 0", "--lon-step nan --lat-step 1"],
)
def test_missing_or_invalid_steps_exit_with_usage_error(run, tmp_path, steps):
    with pytest.raises(SystemExit, match="2"):
        run(
            f"count-nested {steps} --source @tables/location_data.parquet --target @out --quarantine @bad"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


def test_text_commands_chain_end_to_end(spark, run, tmp_path, capsys):
    source = "--source @tables/device_data.parquet"
    run(f"export-points {source} --output @points --quarantine @bad")
    run(f"export-boxes {source} --output @boxes --target @box-table --quarantine @bad")
    run(f"export-axes {source} --output @axes --quarantine @bad")
    run(
        "count-text 0.5 0.25 --points @points --boxes @boxes --output @counts --quarantine @bad"
    )
    run("import-text boxes --lines @boxes --target @imported --quarantine @bad")
    run(f"count-staged 0.5 0.25 {source} --work @stages")

    staged_dir = capsys.readouterr().out.strip()
    assert (
        read_sorted_lines(tmp_path / "counts")
        == read_sorted_lines(staged_dir)
        == ["('a', [((5.0, 5.0), 1), ((5.5, 5.0), 1)])"]
    )
    assert read_sorted_lines(tmp_path / "axes") == [
        '{"device":"a","lons":[5.0],"lats":[5.0]}'
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/imported").drop("file_path")
    ) == [(1, "a", 5.0, 5.0, 5.6, 5.1)]


def test_runs_job_by_name(spark, run, tmp_path):
    run("run upload_device_boxes --tables @tables --output @out")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("a", 5.0, 5.0, 5.6, 5.1, 2)
    ]


def test_lookup_returns_positions_for_device(spark, run, tmp_path):
    run("lookup a --tables @tables --output @out")
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("lon", "lat")
    ) == sorted(POSITIONS * 2)


def test_incremental_loads_are_idempotent_by_load_id(run, work):
    for load_id in (1, 2, 2):
        run(f"merge-boxes {load_id} --source @tables/device_data.parquet --work @boxes")
    run(
        "refresh-counts 1 --lon-step 1 --lat-step 1 --source @tables/location_data.parquet --work @counts"
    )
    run("backfill-days 1 --source @tables/device_data.parquet --work @days")
    assert to_sorted_rows(DeviceBoxes(work / "boxes").read()) == [
        ("a", 5.0, 5.0, 5.6, 5.1, 4, 2)
    ]
    assert to_sorted_rows(BlockCounts(work / "counts", Steps(1, 1)).read()) == [
        ("a", 0, 0, 5.0, 5.0, 2, "added")
    ]
    assert DailyCounts(work / "days").read().count() == 2


def test_streaming_commands_process_all_available_input(
    spark, as_at_scale, run, tables, tmp_path
):
    flat_feed = feed(tables, "device_data")
    nested_feed = feed(tables, "location_data")
    run("run upload_device_boxes --tables @tables --output @boxes")
    run("live positions --work @a --feed", flat_feed)
    run("live-ingest --work @b --feed", nested_feed)
    run(
        "live-counts --lon-step 1 --lat-step 1 --boxes @boxes --work @c --feed",
        nested_feed,
    )
    run("live-match --work @d --feed", flat_feed, "--uploads", nested_feed)
    run("live-crossings --zones @tables/map_zones.parquet --work @e --feed", flat_feed)
    expected_counts = {
        "a/positions": 1,
        "b/points": 2,
        "c/blocks": 1,
        "d/matches": 2,
        "e/carry/even": 2,
    }
    assert {
        folder: spark.read.parquet(f"{tmp_path}/{folder}").count()
        for folder in expected_counts
    } == expected_counts


def test_finishing_streaming_job_flushes_open_sessions(spark, run, tables, tmp_path):
    with pytest.raises(SystemExit):
        run(
            "live sessions --finish --every 1s --work @job --feed",
            feed(tables, "device_data"),
        )
    run("live sessions --finish --work @job --feed", feed(tables, "device_data"))
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/job/sessions").select("device", "points")
    ) == [("a", 2)]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in discover_standard_jobs() if f"`{name}`" not in readme
    ] == []
