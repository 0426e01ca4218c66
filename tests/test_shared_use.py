"""Tests for edge cases of the shared area, route and trip jobs that the sample tables do not cover."""

import pytest

from fleetgrid.operators.fixes import FIX_DEDUP_KEYS, map_points
from fleetgrid.plans import shared_use
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader
from tests.support import make_flat_document, to_sorted_rows, write_tables


def make_trip_documents(*trips):
    """Build flat documents from ``(device, start_time, path)`` tuples, with positions one minute apart."""
    fixes = [
        (device, *position, start_time + 60 * step)
        for device, start_time, path in trips
        for step, position in enumerate(path)
    ]
    return [
        make_flat_document(doc_id, *fix, speed=50.0) for doc_id, fix in enumerate(fixes)
    ]


def test_released_and_suppressed_counts_reconcile_after_rerun(spark, odd_dir, tmp_path):
    points_df = map_points(TableReader(spark, odd_dir).all_fixes())
    release_store = Store.parquet(tmp_path / "release")
    audit_store = Store.parquet(tmp_path / "audit")
    shared_use.write_k_anonymous_counts(
        points_df, release_store, audit_store, min_devices=2, zooms=0
    )
    released_rows = shared_use.write_k_anonymous_counts(
        points_df, release_store, audit_store
    ).collect()
    ((suppressed_count,),) = to_sorted_rows(audit_store.read(spark, "withheld bigint"))
    assert suppressed_count > 0 and min(row.devices for row in released_rows) >= 5
    assert (
        sum(row.ct for row in released_rows) + suppressed_count
        == points_df.select(*FIX_DEDUP_KEYS).distinct().count()
    )


def test_frequent_routes_exclude_subroutes_unless_driven_by_more_devices(
    spark, tmp_path
):
    path = [(5.005 + cell / 100, -5.005) for cell in range(11)]
    trips = [(str(device), 0, path) for device in range(5)] + [
        ("0", 9000, path),
        ("short", 0, path[2:6]),
    ]
    routes_df = shared_use.frequent_routes(
        spark, write_tables(tmp_path, device_data=make_trip_documents(*trips))
    )
    assert to_sorted_rows(routes_df) == [
        (";".join(f"{x},-501" for x in range(500, 511)), 11, 5, 6),
        ("502,-501;503,-501;504,-501;505,-501", 4, 6, 7),
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([(179.999, 5.0), (179.999, 5.1)], [(-179.999, 5.0), (-179.999, 5.1)]),
        ([(10.0, 89.999), (10.0, 89.9)], [(-170.0, 89.999), (11.0, 89.9)]),
    ],
    ids=["date line", "pole"],
)
def test_trips_match_across_antimeridian_and_pole_excluding_same_owner(
    spark, tmp_path, one, other
):
    documents = make_trip_documents(
        ("a", 0, one), ("b", 1800, other), ("late", 3601, other), ("own", -1, one)
    )
    owners = [
        {"binding_id": binding_id, "devicecode": device, "user_id": 7}
        for binding_id, device in enumerate(["a", "own"])
    ]
    matches_df = shared_use.shareable_trips(
        spark, write_tables(tmp_path, device_data=documents, device_owners=owners)
    )
    assert to_sorted_rows(matches_df) == [(0, "a", 1, 2), (2, "b", 1, 0)]
