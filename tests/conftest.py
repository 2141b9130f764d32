"""Fixtures for the shared Spark session and the test warehouses."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starwright.operators.ordered import MIN_SLICE_ROWS_SETTING
from starwright.session import build_session, configured
from tests.warehouses import EXTREME_TIMES, make_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # An accidental cross join should fail rather than just run slowly.
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone, so tests run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Treat keys with a dozen rows as hot keys, so that small tests exercise the skew-handling path."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_sample() -> str:
    """Return the path of a sample with nulls and duplicates in every table, or skip if it is missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return path if os.path.isdir(path) else pytest.skip("There is no sample named odd.")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_times(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("extreme"),
        **make_edge_case_tables(seed=4, times=EXTREME_TIMES)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
