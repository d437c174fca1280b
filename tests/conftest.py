"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratebook.operators.skew import HOT_KEY_ROWS_SETTING
from ratebook.session import session_builder
from tests.support.compare import settings
from tests.support.town import write_random_dataset

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseSerialGC -Xmn200m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session tuned for many short queries on small datasets."""
    session = (
        session_builder("ratebook tests")
        .master("local[4]")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of 1,000 properties with realistic history. Skip if `TEST_DATA_DIR` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset with every kind of edge case on a few properties, and return its path."""
    return write_random_dataset(tmp_path_factory.mktemp("town"), seed=1)


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small tables exercise the skew-handling code paths."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(params=["sample", "hot_town"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test twice: on the sample dataset, and on the synthetic dataset with a low hot key threshold."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("hot_keys")
    return request.getfixturevalue("town_dir")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")
