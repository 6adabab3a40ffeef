from __future__ import annotations

import os

import pytest

from earshot.session import start_session
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with two attempts per task. Results must not depend on its time zone."""
    session = start_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "10g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_plans(spark):
    """Force small inputs to use the query plans intended for large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")
