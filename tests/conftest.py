"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from duecast.cli import main
from duecast.session import build_session
from duecast.sources.lake import Lake
from duecast.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.helpers import settings

# The tests compile thousands of generated classes, which would fill the default JVM code cache.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.checkpoint.dir": str(temp_dir / "scratch"),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), like=small_dir)


@pytest.fixture
def lake(spark: SparkSession, small_dir: str) -> Lake:
    return Lake(spark, small_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(lake: Lake, warehouse: Warehouse, tmp_path) -> Callable[[str], None]:
    """Return a CLI runner for the test lake and warehouse that expands `{model}` and `{landing}` to temp paths."""

    def run_command(command: str) -> None:
        arguments = command.format(
            model=tmp_path / "model", landing=tmp_path / "landing"
        ).split()
        main([*arguments, "--lake", lake.folder, "--warehouse", warehouse.root])

    return run_command


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small inputs stay spread across shuffle partitions, as large inputs would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
