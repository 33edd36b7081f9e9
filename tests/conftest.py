"""Shared fixtures: the Spark session and test data directories."""

import os

import pytest

from tagtide.session import build_session
from tagtide.streaming.runner import StreamingJobOptions
from tests import odd_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a non-UTC session time zone: no result may depend on it.
    session = build_session(
        "tagtide-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.ui.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Small edge-case tables with nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def options(tmp_path) -> StreamingJobOptions:
    return StreamingJobOptions(
        str(tmp_path / "output"), str(tmp_path / "checkpoint"), mode="drain"
    )
