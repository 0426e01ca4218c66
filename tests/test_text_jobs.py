"""Test the text file jobs: output formats, numeric precision, validation and resuming runs."""

import random
from pathlib import Path

import pytest

from fleetgrid import schemas
from fleetgrid.plans.exports import (
    convert_box_folder,
    export_axes,
    export_boxes,
    export_points,
)
from fleetgrid.plans.text_counts import count_text_folders, run_stages
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader
from fleetgrid.sources.text import select_valid_records, parse_point_lines, read_lines
from tests.support import (
    get_file_mtimes,
    make_flat_document,
    frame,
    read_sorted_lines,
    to_sorted_rows,
    write_text_folder,
)

FIXES = [("a", 1.0, 0.5), ("a", 0.0, 0.0), ("a", 0.25, 0.125), ("it's", 3.0, 4.0)]
STAGED_LINE = (
    "('a', [((0.0, 0.0), 1), ((0.0, 0.25), 0), ((0.5, 0.0), 0), ((0.5, 0.25), 0)])"
)


def make_store(spark, path, fixes):
    store = Store.parquet(path)
    store.replace(
        frame(
            spark,
            [make_flat_document(doc_id, *fix) for doc_id, fix in enumerate(fixes)],
            schemas.FLAT_DOCUMENTS,
        )
    )
    return store


@pytest.fixture
def source(spark, tmp_path):
    return make_store(spark, tmp_path / "source", FIXES)


@pytest.fixture
def quarantine(tmp_path):
    return Store.parquet(tmp_path / "quarantine")


def test_point_box_and_axis_export_formats(source, quarantine, work, tmp_path):
    export_points(source, work / "points", quarantine)
    boxes_df = export_boxes(
        source, work / "boxes", Store.parquet(tmp_path / "target"), quarantine
    )
    export_axes(source, work / "axes", quarantine)
    assert read_sorted_lines(tmp_path / "points") == [
        "('a', (0.25, 0.125))",
        "('a', (1.0, 0.5))",
    ]
    assert read_sorted_lines(tmp_path / "boxes") == ["('a', ((0.0, 0.0), (1.0, 0.5)))"]
    assert to_sorted_rows(boxes_df) == [("a", 0, 0, 1, 0.5), ("it's", 3, 4, 3, 4)]
    assert read_sorted_lines(tmp_path / "axes") == [
        '{"device":"a","lons":[0.0],"lats":[0.0]}',
        '{"device":"it\'s","lons":[],"lats":[]}',
    ]


def test_converts_box_lines_to_axis_lines_in_tuple_format(
    spark, quarantine, work, tmp_path
):
    write_text_folder(tmp_path / "boxes", "('a', ((1, 5), (2, 5)))", "('a', (1, 5))")
    axes_df = convert_box_folder(
        work / "boxes", work / "axes", quarantine, lon_step=0.5
    )
    assert (
        read_sorted_lines(tmp_path / "axes")
        == [axes_df.first().axis_line]
        == ["('a', ([1.0, 1.5], []))"]
    )
    assert to_sorted_rows(quarantine.read(spark, "line_text string")) == [
        ("('a', (1, 5))",)
    ]


def test_doubles_round_trip_through_text_exactly(spark, quarantine, work, tmp_path):
    rng = random.Random(0)
    fixes = [
        ("a, (b)", rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300), rng.random())
        for _ in range(2000)
    ]
    fixes.append(("", 5e-324, 1.7976931348623157e308))
    export_points(
        make_store(spark, tmp_path / "source", fixes), work / "points", quarantine
    )
    assert to_sorted_rows(
        select_valid_records(parse_point_lines(read_lines(work / "points")))
    ) == sorted(fixes)


def test_oversized_axes_fail_export_before_writing(spark, quarantine, work, tmp_path):
    fixes = [("a", 5.0, 5.0), ("absurd", 5.0, 5.0), ("absurd", 1e300, 5.0)]
    with pytest.raises(ValueError, match="device 'absurd' needs"):
        export_axes(
            make_store(spark, tmp_path / "source", fixes), work / "axes", quarantine
        )
    assert not (work / "axes").exists()


def test_multi_strip_grid_is_written_as_one_line(quarantine, work, tmp_path):
    max_corners = [("a", 301, 201), ("a", 301, 201), ("b", 3, 20_001), ("c", 2, 2)]
    write_text_folder(tmp_path / "points")
    write_text_folder(
        tmp_path / "boxes",
        *[repr((code, ((1, 1), (lon, lat)))) for code, lon, lat in max_corners],
    )
    count_text_folders(
        work / "points", work / "boxes", work / "counts", quarantine, 1, 1
    )
    assert to_sorted_rows(read_lines(work / "counts").select("line_text")) == [
        (
            repr(
                (
                    code,
                    [
                        ((float(x), float(y)), 0)
                        for x in range(1, lon)
                        for y in range(1, lat)
                    ],
                )
            ),
        )
        for code, lon, lat in max_corners
    ]


def test_exported_and_rejected_counts_sum_to_input_count(
    spark, odd_dir, quarantine, work
):
    tables = TableReader(spark, odd_dir)
    export_points(tables.store("device_data"), work / "points", quarantine)
    rejected_count = (
        quarantine.read(spark, "reason string").filter("reason IS NOT NULL").count()
    )
    assert (
        0
        < rejected_count
        == tables.read("device_data").count() - read_lines(work / "points").count()
    )


def test_existing_output_folder_raises_before_writing(
    source, quarantine, work, tmp_path
):
    write_text_folder(tmp_path / "taken", "keep me")
    mtimes_before = get_file_mtimes(tmp_path)
    existing_dir = work / "taken"
    for job in (
        lambda: export_points(source, existing_dir, quarantine),
        lambda: export_boxes(
            source, existing_dir, Store.parquet(tmp_path / "target"), quarantine
        ),
        lambda: export_axes(source, existing_dir, quarantine),
        lambda: convert_box_folder(existing_dir, existing_dir, quarantine),
        lambda: count_text_folders(
            existing_dir, existing_dir, existing_dir, quarantine, 1, 1
        ),
    ):
        with pytest.raises(FileExistsError):
            job()
    with pytest.raises(ValueError):
        count_text_folders(existing_dir, existing_dir, work / "free", quarantine, 1, -1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_writes_one_line_per_valid_box_without_evaluating_input(
    spark, quarantine, work, tmp_path
):
    # Synthetic code injection payload: creates a marker file if the line is evaluated.
    injection_line = f"open('{tmp_path}/evaluated', 'w')"
    write_text_folder(
        tmp_path / "points",
        "('a', (1, 1))",
        " ( 'a',(1e0 , +1.) )\r",
        "('0000', (0, 0))",
        injection_line,
        "",
    )
    box_lines = ["('a', ((1, 1), (2, 2)))"] * 2 + [
        "('b', ((1, 1), (2, 2)))",
        "('c', ((2, 2), (1, 1)))",
        "('a', (1, 1))",
    ]
    write_text_folder(tmp_path / "boxes", *box_lines)
    count_text_folders(
        work / "points", work / "boxes", work / "counts", quarantine, 1, 1
    )

    expected = ["('a', [((1.0, 1.0), 2)])"] * 2 + [
        "('b', [((1.0, 1.0), 0)])",
        "('c', [])",
    ]
    assert read_sorted_lines(tmp_path / "counts") == expected
    assert to_sorted_rows(
        quarantine.read(spark, "line_text string, reason string")
    ) == [
        ("('0000', (0, 0))", "placeholder"),
        ("('a', (1, 1))", "broken"),
        (injection_line, "broken"),
    ]
    assert not (tmp_path / "evaluated").exists()


def test_resumed_run_skips_completed_stages(source, work, tmp_path):
    run_stages(source, work / "stages", 0.5, 0.25, until="boxes")
    mtimes_before = get_file_mtimes(tmp_path / "stages")
    counts_dir = run_stages(
        Store.parquet(tmp_path / "unreachable"), work / "stages", 0.5, 0.25
    )
    assert read_sorted_lines(counts_dir.path) == [STAGED_LINE]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "stages").items()


def test_partially_written_stage_is_rerun(source, work):
    partial_stage_dir = Path(
        run_stages(source, work / "stages", 0.5, 0.25, until="points").path
    )
    (partial_stage_dir / "_SUCCESS").unlink()
    (partial_stage_dir / "part-stale").write_text("('a', (0.5, 0.25))\n")
    assert read_sorted_lines(run_stages(source, work / "stages", 0.5, 0.25).path) == [
        STAGED_LINE
    ]
