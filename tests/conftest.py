"""Shared fixtures for the Spark session and input directories."""

import os
import time
from pathlib import Path

import pytest
from hypothesis import settings

from loanrisk.session import get_session
from tests import odd_tables
from tests.tables import write_inputs

# Use few examples and no deadline, because every example runs Spark jobs.
settings.register_profile("spark", max_examples=8, deadline=None, derandomize=True)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the time zone of this process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_session(
        "loanrisk tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def no_inlining(monkeypatch):
    """Treat every config table as too large to inline in the query plan."""
    monkeypatch.setattr("loanrisk.operators.small_tables.MAX_INLINE_ROWS", 1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample portfolios for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    """Return the path to a portfolio of about 3,000 loans."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> Path:
    """Return the path to a portfolio of about 30,000 loans, enough for holdout model evaluation."""
    return data_root / "sf0.1"


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list]:
    """Generate a small portfolio in which most rows have data quality issues."""
    return odd_tables.generate_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> Path:
    """Create an input directory containing ``odd_rows``."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Create an input directory with empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
