"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cargolake.gold.build import get_or_build_lake
from cargolake.session import build_session
from cargolake.sources.lake import Lake
from tests.support.messy import write_messy_staging
from tests.support.staging import write_staging

# Disable auto-broadcast joins and partition coalescing so small tables get large-table query plans.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    session: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: session.conf.get(key) for key in settings}
    for key, value in settings.items():
        session.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            session.conf.set(key, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "cargolake tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that resolves a generated dataset name, such as ``sf0.01``, to its directory."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda name: str(Path(data_dir) / name)


@pytest.fixture
def staging(spark, tmp_path) -> Callable[..., str]:
    """Return a function that writes the given rows to a new staging directory."""
    counter = count()
    return lambda **tables: write_staging(
        tmp_path / f"staging-{next(counter)}", **tables
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_staging(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return write_messy_staging(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session")
def sample_lake(spark, sample_data) -> Lake:
    """Return the silver and gold layers for the smallest sample. Tests must not modify these tables."""
    return get_or_build_lake(spark, sample_data("sf0.001"))
