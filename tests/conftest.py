"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from playtally.session import CHECKPOINT_SETTING, build_session
from playtally.sources.folder import Folder
from tests.messy_tables import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST-observing time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a restart, so existing files appear to come from another process."""
    return lambda: monkeypatch.setattr("playtally.sources.folder._made_here", set())
