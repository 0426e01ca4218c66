"""Regression tests for the physical plan properties that the main jobs need in order to scale."""

import re

import pytest

from fleetgrid.plans import (
    block_counts,
    block_reports,
    maps,
    movement,
    relations,
    storage,
)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(job):
        job(spark, odd_dir).explain(mode="formatted")
        return capsys.readouterr().out

    return explain_job


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_sparse_count_prunes_columns_and_shuffles_only_partial_counts(plan_of):
    plan = plan_of(block_counts.block_count_sparse)
    assert (
        "ReadSchema: struct<devicecode:string,gps:struct<coordinates:array<double>>>"
        in plan
    )
    assert operators(plan).count("Exchange") == 1 and "partial_count" in plan


def test_device_boxes_prune_nested_schema_to_coordinates(plan_of):
    entry_schema = "struct<gps:struct<coordinates:array<double>>>"
    assert (
        f"ReadSchema: struct<devicecode:string,data:array<{entry_schema}>>"
        in plan_of(block_reports.upload_device_boxes)
    )


def test_device_lookup_pushes_filter_down_to_both_scans(plan_of):
    assert (
        plan_of(storage.device_lookup).count(
            f"EqualTo(devicecode,{storage.LOOKUP_DEVICE})"
        )
        == 2
    )


def test_bounding_box_query_prunes_partitions(plan_of):
    plan = plan_of(storage.tiled_point_store)
    assert (
        re.search(r"PartitionFilters: .*area_x.*area_y", plan)
        and "GreaterThanOrEqual(lon,12.38)" in plan
    )


@pytest.mark.parametrize(
    "job", [movement.device_trips, movement.daily_distance, movement.cell_stays]
)
def test_tracks_are_scanned_once_when_device_is_split_across_tasks(
    plan_of, as_at_scale, job
):
    plan = plan_of(job)
    assert (
        "_fences" in plan
        and "NestedLoop" not in plan
        and operators(plan).count("Scan") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        maps.zone_point_counts,
        relations.colocated_devices,
        block_reports.overlapping_device_boxes,
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        " ".join(operators(plan_of(job))),
    )
