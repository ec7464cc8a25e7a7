"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.small_tables import write_small_tables
from topicloom.plans.prepare import corpus_from_lines
from topicloom.runtime import BROADCAST_BYTES_KEY, CHECKPOINT_DIR_KEY
from topicloom.sources.tables import TableReader


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs; these two settings reduce per-job overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # Days and hours are computed in UTC. A fractional-hour offset exposes accidental use of local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    """Return the directory containing the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_small_tables(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write the small tables with saved models only (no text or documents) and return their directory."""
    return write_small_tables(tmp_path_factory.mktemp("empty"), models_only=True)


@pytest.fixture(scope="session", params=["small", "sample"])
def data_dir(request):
    """Parametrize tests over the small and sample data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def small(spark, small_dir):
    """Return a reader that loads the small tables as DataFrames."""
    return TableReader(spark, small_dir)


@pytest.fixture(scope="session")
def small_corpus(small):
    """Build a training corpus from the small tables."""
    return corpus_from_lines(small.corpus_lines(), small.stop_words())


@pytest.fixture
def forbid_broadcast(spark):
    """Yield a function that disables vocabulary and model broadcasts by setting the size threshold to zero."""
    yield lambda: spark.conf.set(BROADCAST_BYTES_KEY, "0")
    spark.conf.unset(BROADCAST_BYTES_KEY)
