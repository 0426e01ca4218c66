"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetgrid.operators.skew import MIN_SHARE_SETTING
from fleetgrid.session import build_session, temporary_settings
from fleetgrid.sources.folders import Folder
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session that retries failed tasks and uses a non-UTC time zone, which must not affect any result."""
    session = build_session(
        "fleetgrid-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_path_factory.getbasetemp()}/derby.log",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    """Force large-scale code paths on small inputs by disabling auto-broadcast and lowering the hot-key threshold."""
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SHARE_SETTING: "8"}
    ):
        yield


@pytest.fixture
def work(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_fleet())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize over the sample tables, the edge-case fleet with hot-key handling forced on, and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("as_at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
