"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from eventlake.operators.lookup import BROADCAST_BYTES_SETTING
from eventlake.operators.skew import MIN_SLICE_ROWS_SETTING
from eventlake.session import build_session
from tests.builders import Tables
from tests.odd_tables import write_edge_case_tables

# Disable broadcast joins, and force hot keys to be split and salted.
HUGE_INPUT_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "1",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # The suite runs many short jobs, so fast JIT compilation and class sharing matter most.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths for the duration of the test."""
    configure(HUGE_INPUT_SETTINGS)


@pytest.fixture(scope="session")
def unusual_spark(spark):
    """Return a second session that forces the large-input code paths and uses a time zone far from UTC."""
    session = spark.newSession()
    for key, value in (
        HUGE_INPUT_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, duplicates, malformed bodies and hot keys."""
    return write_edge_case_tables(Tables(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Return empty raw tables for a test to populate."""
    return Tables(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
