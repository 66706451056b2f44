"""Shared fixtures.

The Spark session deliberately uses a time zone that is neither UTC nor the exchange's. It also lowers the slicing
threshold to a few dozen rows, so that small tests exercise the code paths that handle hot keys on a cluster.
"""

import os

import pytest

from barloom.operators.slices import DEFAULT_MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING
from barloom.session import build_session
from tests.support import connect_duckdb, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            MIN_SLICE_ROWS_SETTING: "64",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def standard_slices(spark):
    """Use the default slice size for long-running jobs whose steps are tested with small slices elsewhere."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(DEFAULT_MIN_SLICE_ROWS)}):
        yield


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
