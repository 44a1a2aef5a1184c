"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.building import write_tables
from vintagelake.session import build_session
from vintagelake.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that retries failed tasks once and uses a large UTC offset to expose time zone bugs."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake whose path contains characters that are special in URIs and glob patterns."""
    return Lake(spark, str(tmp_path / "a lake [1]"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
