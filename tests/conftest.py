"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from stowcast.session import build_session
from stowcast.settings import ModelSettings, Paths, Settings
from stowcast.sources.tables import create_local_table

pytest.register_assert_rewrite("tests.comparison")

# Tests run thousands of tiny plans once each, so the JVM's optimising compiler never pays off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``table("a int, b string", [(1, "x")])``."""
    return lambda schema, rows=(): create_local_table(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values on the shared session and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return default settings with per-test temporary paths and small models that fit quickly."""
    paths = Paths(raw_folder=str(tmp_path / "raw"), output=str(tmp_path / "output"))
    return Settings(paths=paths, model=ModelSettings(trees=2))
