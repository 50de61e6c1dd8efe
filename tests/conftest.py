"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from pressgauge import build_session
from tests.samples import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a non-UTC time zone, to expose any dependence on the session zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A sample dataset of a few thousand realistic articles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """An edge-case dataset with nulls, ties, duplicate keys and malformed payloads."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset with configuration tables but no articles."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
