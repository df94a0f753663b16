"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stockloom import limits
from stockloom.session import build_session
from tests.support.extracts import ExtractBuilder
from tests.support.sessions import LARGE_DATA_SETTINGS, with_settings

# Thousands of tiny jobs run faster with the optimizing JIT compiler disabled.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            limits.BUCKETS.setting: "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans on small inputs."""
    return with_settings(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(params=["spark", "large_spark"], ids=["small", "large"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample staging areas sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def extracts(tmp_path) -> ExtractBuilder:
    return ExtractBuilder(tmp_path / "staging")


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
