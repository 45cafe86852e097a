"""Fixtures for the corpus tests, which share a SparkSession so Python workers start only once."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.conftest import local_session
from wardlight.operators import joins


@pytest.fixture(scope="package")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {"spark.master": "local[4]", "spark.sql.shuffle.partitions": "4"}
    yield from local_session(tmp_path_factory.mktemp("checkpoints"), settings)


@pytest.fixture
def large_lookups(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Simulate a large corpus whose lookup tables are too big to broadcast in full."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
