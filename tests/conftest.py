"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickledger.plans.inputs import Inputs
from clickledger.session import create_session
from tests import awkward_data, examples
from tests.tables import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with DST transitions at midnight.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_session("clickledger-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to sample tables small enough for every job to run quickly."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to sample tables large enough to evaluate estimates and trained models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small tables with many nulls, duplicates, ties, hot keys and invalid values."""
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a full set of empty raw tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Inputs:
    """Inputs built from the example datasets with hand-computed results."""
    folder = tmp_path_factory.mktemp("example")
    return Inputs(
        spark,
        write_raw_tables(folder, ad_events=examples.AD_EVENTS, **examples.COMMERCE),
    )
