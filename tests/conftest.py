"""Shared fixtures: a module-scoped SparkSession and session-scoped test datasets."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_rows
from tests.support import data_folder, write_tables
from wardlight import build_session

# On tables this small, query planning and compilation take longer than execution.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="module")
def spark_settings() -> dict[str, str]:
    """Override this fixture in a test module to change its Spark configuration."""
    return {}


@pytest.fixture(scope="module")
def spark(
    tmp_path_factory: pytest.TempPathFactory, spark_settings: dict[str, str]
) -> Iterator[SparkSession]:
    yield from local_session(tmp_path_factory.mktemp("checkpoints"), spark_settings)


def local_session(
    checkpoint_dir: Path, settings: dict[str, str]
) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            **_SMALL_DATA_SPARK_CONF,
            **settings,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
