"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from pinwatch.session import build_session
from tests.builders import make_edge_case_tables, write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs that gain nothing from full JIT or large memory pages.
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC and with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables, with about 500 pincodes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small edge-case tables with ties, duplicates, nulls and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
