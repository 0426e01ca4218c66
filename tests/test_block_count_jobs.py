"""Test the output, validation and quarantine behaviour of the block count jobs."""

import json
from math import nan

import numpy as np
import pytest

from fleetgrid import schemas
from fleetgrid.functions.positions import ZeroRule
from fleetgrid.operators import listings
from fleetgrid.plans.block_counts import (
    block_count_flat,
    block_count_nested,
    count_flat_collection,
    count_nested_collection,
)
from fleetgrid.sources.scratch import scratch_scope
from fleetgrid.sources.stores import Store
from tests.support import (
    at,
    get_file_mtimes,
    make_flat_document,
    frame,
    to_sorted_rows,
    make_nested_document,
    write_tables,
    write_text_folder,
)

POSITIONS = [(104.0, 30.0), (104.6, 30.3), (104.2, 30.1), (0.0, 0.0)]
EXPECTED_LISTING = (
    "[[[104.0, 30.0], 2], [[104.0, 30.25], 0], [[104.5, 30.0], 0], [[104.5, 30.25], 1]]"
)


@pytest.fixture
def stores(tmp_path):
    return [
        Store.parquet(tmp_path / name) for name in ("source", "target", "quarantine")
    ]


@pytest.fixture
def count_uploads(spark, stores):
    def run_count_job(*uploads, **options):
        stores[0].replace(frame(spark, list(uploads), schemas.NESTED_DOCUMENTS))
        return to_sorted_rows(
            count_nested_collection(
                spark, *stores, lon_step=0.5, lat_step=0.25, **options
            )
        )

    return run_count_job


def read_rejected_rows(spark, stores):
    return to_sorted_rows(
        stores[2].read(spark, "doc_id bigint, pos int, device string, reason string")
    )


def test_counts_are_independent_of_upload_batching(count_uploads):
    single_fix_uploads = [
        make_nested_document(doc_id, "many", [position])
        for doc_id, position in enumerate(POSITIONS)
    ]
    assert count_uploads(
        make_nested_document(9, "one", POSITIONS), *single_fix_uploads
    ) == [("many", EXPECTED_LISTING), ("one", EXPECTED_LISTING)]


def test_rerun_overwrites_target_even_with_empty_result(count_uploads):
    count_uploads(make_nested_document(1, "old", POSITIONS))
    assert count_uploads(make_nested_document(1, "new", [(5.0, 5.0)])) == [
        ("new", "[]")
    ]
    assert count_uploads(make_nested_document(1, "lost", [(0.0, 0.0)])) == []


def test_quarantines_invalid_entries_and_keeps_valid_ones(spark, stores, count_uploads):
    mixed_upload = make_nested_document(
        1, "a", [(nan, 2.0), (1.0,), (0.7, 30.0), *POSITIONS]
    )
    mixed_upload["data"].append(None)
    assert count_uploads(
        mixed_upload,
        make_nested_document(2, "0000", POSITIONS[:1]),
        make_nested_document(3, "b", []),
    ) == [("a", EXPECTED_LISTING)]
    assert read_rejected_rows(spark, stores) == [
        (1, 0, "a", "not_finite"),
        (1, 1, "a", "short"),
        (1, 2, "a", "zero_axis"),
        (1, 6, "a", "zero_pair"),
        (1, 7, "a", "no_gps"),
        (2, 0, "0000", "no_device"),
        (3, 0, "b", "no_data"),
    ]


def test_exact_zero_rule_keeps_positions_near_equator(count_uploads):
    near_equator = make_nested_document(1, "a", [(30.0, 0.5), (30.1, 0.6), (0.0, 0.0)])
    assert count_uploads(near_equator, zero_rule=ZeroRule.EXACT) == [
        ("a", "[[[30.0, 0.5], 2]]")
    ]


def test_grid_exceeding_string_limit_fails_and_preserves_previous_output(
    count_uploads, tmp_path
):
    zero_height_upload = make_nested_document(3, "flat", [(5.0, 5.0), (1e300, 5.0)])
    assert count_uploads(
        make_nested_document(1, "a", POSITIONS), zero_height_upload
    ) == [("a", EXPECTED_LISTING), ("flat", "[]")]
    mtimes_before = get_file_mtimes(tmp_path / "target")
    with pytest.raises(ValueError, match="device 'absurd' needs"):
        count_uploads(
            make_nested_document(1, "a", POSITIONS),
            make_nested_document(2, "absurd", [(5.0, 5.0), (1e300, 1e300)]),
        )
    assert get_file_mtimes(tmp_path / "target") == mtimes_before


def test_size_check_uses_exact_length_when_block_count_is_inconclusive(
    count_uploads, monkeypatch
):
    monkeypatch.setattr(listings, "LONGEST_STRING_BYTES", len(EXPECTED_LISTING) + 1)
    assert count_uploads(make_nested_document(1, "a", POSITIONS)) == [
        ("a", EXPECTED_LISTING)
    ]
    with pytest.raises(ValueError, match="device 'ab' needs"):
        count_uploads(make_nested_document(1, "ab", POSITIONS))


def test_distant_outlier_fix_produces_complete_grid(spark, tmp_path):
    positions = [(12.4, 18.2), (12.41, 18.215), (-170.0, -20.0)]
    with scratch_scope():
        blocks_df = block_count_nested(
            spark,
            write_tables(
                tmp_path, location_data=[make_nested_document(1, "a", positions)]
            ),
        )
        assert blocks_df.selectExpr(
            "count(*)", "max(i)", "max(j)", "sum(ct)"
        ).first() == (9121 * 3822, 9120, 3821, 3)


def test_multi_megabyte_listing_matches_stored_document(spark, stores, tmp_path):
    fixes = [("a", 12.4, 18.2), ("a", 12.41, 18.215), ("a", 2.0, 2.0), ("b", 5.0, 5.0)]
    data_dir = write_tables(
        tmp_path,
        device_data=[make_flat_document(n, *fix) for n, fix in enumerate(fixes)],
    )
    source = Store.parquet(f"{data_dir}/device_data.parquet")
    target = Store("json", {"path": str(tmp_path / "out")})
    with scratch_scope():
        stored_rows = to_sorted_rows(
            count_flat_collection(spark, source, target, stores[2], 0.02, 0.01)
        )
        listing_rows = to_sorted_rows(block_count_flat(spark, data_dir))
    assert [(device, *totals) for device, _, *totals in listing_rows] == [
        ("a", 521 * 1622, 3),
        ("b", 0, 0),
    ]
    assert [(device, len(json.loads(blocks))) for device, blocks in stored_rows] == [
        ("a", 521 * 1622),
        ("b", 0),
    ]
    assert all(row[:2] == document for row, document in zip(listing_rows, stored_rows))


@pytest.mark.parametrize("format", ["json", "parquet"])
def test_multi_chunk_documents_are_stored_intact(spark, stores, tmp_path, format):
    corners = {
        "wide": (301.0, 201.0),
        'ta"ll\n': (3.0, 20_001.0),
        "small": (2.0, 2.0),
        "flat": (9.0, 1.0),
    }
    uploads = [
        make_nested_document(n, device, [(1.0, 1.0), corner])
        for n, (device, corner) in enumerate(corners.items())
    ]
    stores[0].replace(frame(spark, uploads, schemas.NESTED_DOCUMENTS))
    target = Store(format, {"path": str(tmp_path / "out")})
    stored_rows = to_sorted_rows(
        count_nested_collection(
            spark, stores[0], target, stores[2], lon_step=1, lat_step=1
        )
    )
    assert stored_rows == sorted(
        (
            device,
            json.dumps(
                [
                    [[x, y], int(x == y == 1)]
                    for x in np.arange(1.0, lon)
                    for y in np.arange(1.0, lat)
                ]
            ),
        )
        for device, (lon, lat) in corners.items()
    )


def test_invalid_grid_steps_fail_before_any_write(spark, stores, tmp_path):
    stores[0].replace(
        frame(spark, [make_flat_document(1, "a", 5.0, 5.0)], schemas.FLAT_DOCUMENTS)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError):
        count_flat_collection(spark, *stores, 0.5, 0)
    with pytest.raises(ValueError):
        count_nested_collection(spark, *stores, lon_step=nan, lat_step=1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_document_store_maps_source_field_names(spark, stores, tmp_path):
    documents = [
        {"DeviceCode": "a", "Gps": {"Coordinates": position}, "Extra": 1}
        for position in POSITIONS
    ]
    # The truncated line is synthetic test data.
    source = Store.documents(
        "json",
        {
            "path": write_text_folder(
                tmp_path / "in", *map(json.dumps, documents), '{"De'
            )
        },
    )
    target = Store("json", {"path": str(tmp_path / "out")})
    assert to_sorted_rows(
        count_flat_collection(spark, source, target, stores[2], 0.5, 0.25)
    ) == [("a", EXPECTED_LISTING)]
    assert [reason for *_, reason in read_rejected_rows(spark, stores)] == [
        "no_device",
        "zero_pair",
    ]


def test_oversized_extra_fields_do_not_break_parsing(spark, tmp_path):
    extra_values = ["7" * 1200, "[" * 1100 + "]" * 1100]
    lines = [f'{{"Extra": {extra}, "DeviceCode": "a"}}' for extra in extra_values]
    source = Store.documents(
        "json", {"path": write_text_folder(tmp_path / "in", *lines)}
    )
    assert to_sorted_rows(
        source.read(spark, schemas.FLAT_DOCUMENTS).select("devicecode")
    ) == [("a",), ("a",)]


def test_exported_documents_preserve_id_time_and_speed(spark, tmp_path):
    fix = {"GpsTime": "2025-03-03T00:01:00Z", "Speed": 7.5}
    documents = [{"_id": "67bbda4900000000000001d8", **fix}, {"_id": 12, **fix}]
    source = Store.documents(
        "json",
        {"path": write_text_folder(tmp_path / "in", *map(json.dumps, documents))},
    )
    documents_df = source.read(spark, schemas.FLAT_DOCUMENTS).select(
        "doc_id", "gps_time", "speed_kmh"
    )
    assert to_sorted_rows(documents_df) == [
        (12, at(60), 7.5),
        (0x67BBDA4900001D8, at(60), 7.5),
    ]
