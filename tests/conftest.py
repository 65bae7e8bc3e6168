"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from marketpanel.operators.skew import HOT_KEY_SETTING
from marketpanel.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import setting

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help="folders under TEST_DATA_DIR to cross-check on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with a half-hour offset exposes code that assumes a UTC session.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


@pytest.fixture(scope="module")
def data_dir(request) -> str:
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def hot_key_rows(spark, request):
    """Lower the hot key threshold so that small tables exercise skew handling."""
    with setting(spark, HOT_KEY_SETTING, request.param):
        yield request.param
