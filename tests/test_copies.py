"""Tests for counting duplicate rows with task sizes that stay bounded as the input grows."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from wardlight.operators import copies
from wardlight.sources.star import DataFrameSource

ROWS, FLOOD = 1_000_000, 200_000


@pytest.fixture(scope="module")
def event_log(tmp_path_factory):
    return tmp_path_factory.mktemp("event_log")


@pytest.fixture(scope="module")
def spark_settings(event_log):
    return {
        "spark.buffer.pageSize": "1m",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(event_log),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
    }


def test_weighted_dedup_bounds_task_size_for_large_partition_and_hot_key(
    spark, event_log, monkeypatch
):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 50_000)
    key_col = F.when(F.col("id") < ROWS + 10, F.col("id") % ROWS).alias("key")
    df = spark.range(ROWS + 10 + FLOOD, numPartitions=1).select(
        key_col, F.lit(1).alias("tally")
    )
    corrections_df = DataFrameSource(spark, {}).weighted(df).filter("weight != 1")
    expected = dict.fromkeys(range(10), -1) | {None: 1 - FLOOD}
    assert dict(collect_rows(corrections_df, "key", "weight")) == expected

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (log_file,) = event_log.glob("local-*")
    events = [json.loads(line) for line in log_file.read_bytes().split(b"\n")[:-1]]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert max(metrics["Peak Execution Memory"] for metrics in task_metrics) < 24 * ROWS
    shuffle_records_read = [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]
    assert (
        max(shuffle_records_read) < FLOOD / 2 and sum(shuffle_records_read) < 1.1 * ROWS
    )


def test_unique_rows_are_not_shuffled_in_full(spark, event_log, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 50_000)
    (log_file,) = event_log.glob("local-*")
    log_offset = log_file.read_bytes().rfind(b"\n") + 1
    n_keys = 200_000
    keys_df = spark.range(n_keys + 3).select((F.col("id") % n_keys).alias("key"))
    df = keys_df.withColumn("note", F.sha2(F.col("key").cast("string"), 256))
    corrections_df = DataFrameSource(spark, {}).weighted(df).filter("weight != 1")
    assert dict(collect_rows(corrections_df, "key", "weight")) == dict.fromkeys(
        range(3), -1
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    events = [
        json.loads(line)
        for line in log_file.read_bytes()[log_offset:].split(b"\n")[:-1]
    ]
    write_metrics = [
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in events
        if "Task Metrics" in e
    ]
    assert (
        sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics) < 24 * n_keys
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 4_000)
    monkeypatch.setattr(copies, "row_hash", lambda df: F.col("key") % 1_000)
    df = spark.range(20_002).select((F.col("id") % 20_000).alias("key"))
    assert sorted(collect_rows(copies.find_duplicate_rows(df))) == [(0, 2), (1, 2)]
