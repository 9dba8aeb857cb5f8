"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from claimtally.session import build_session
from claimtally.sources import workspace
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set the environment variable TEST_DATA_DIR to the folder that holds sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with many nulls, blanks, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, awkward_data.generate_tables())
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def saved_tables(monkeypatch):
    """Capture the intermediate DataFrames materialized during a test, with their pre-write query plans."""
    captured_dfs = []
    original_write = workspace._written

    def capture_and_write(rows, path):
        captured_dfs.append(rows)
        return original_write(rows, path)

    monkeypatch.setattr(workspace, "_written", capture_and_write)
    return captured_dfs
