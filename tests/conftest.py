"""Shared fixtures: the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_data import write_edge_case_tables
from tests.support import setting
from tickloom.operators.joins import BROADCAST_ROWS_SETTING
from tickloom.operators.series import SEGMENT_ROWS_SETTING
from tickloom.session import build_session
from tickloom.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def samples():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def short_segments(spark):
    """Split series into segments much shorter than any window frame to cover all boundary cases."""
    with setting(spark, SEGMENT_ROWS_SETTING, "15"):
        yield


@pytest.fixture
def no_broadcast(spark):
    with setting(spark, BROADCAST_ROWS_SETTING, "0"):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample tables and the small edge-case tables (with short segments)."""
    if request.param == "odd":
        request.getfixturevalue("short_segments")
    return request.getfixturevalue(f"{request.param}_dir")
