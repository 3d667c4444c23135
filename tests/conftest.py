"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from matchcast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.league import generate_league_tables
from tests.support import CLUSTER_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic dataset large enough to train the models."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(folder, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with nulls, ties, duplicates and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def league(tmp_path_factory) -> str:
    """Return the path to a small dataset whose scores correlate with team ranks."""
    return write_tables(tmp_path_factory.mktemp("league"), **generate_league_tables())


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    """Run a test twice: with default settings (broadcast) and with `as_on_a_cluster` (shuffle)."""
    if request.param == "shuffled":
        request.getfixturevalue("as_on_a_cluster")


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_SETTINGS):
        yield
