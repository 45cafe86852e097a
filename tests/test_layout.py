"""Tests for deduplicating and clustering fact tables for warehouse storage."""

import re

from pyspark.sql import functions as F

from tests.rows import event
from tests.support import physical_plan, collect_rows, write_tables
from wardlight.operators import copies
from wardlight.sources.layout import cluster_for_storage
from wardlight.sources.schemas import EVENTS
from wardlight.sources.star import open_star


def apply_storage_layout(spark, tables_dir, events):
    df = open_star(spark, write_tables(tables_dir, {EVENTS: events})).read(EVENTS)
    return cluster_for_storage(
        EVENTS, df.withColumn("copies", F.lit(1)), copies.sample_rows(df)
    )


def test_deduplicates_and_clusters_in_single_shuffle(spark, tmp_path):
    events = [event("a", "2024-01-01", event_id="e")] * 2 + [
        event(None, None, event_id="f")
    ]
    df = apply_storage_layout(spark, tmp_path, events)
    assert len(re.findall(r"\(\d+\) Exchange", physical_plan(df))) == 1
    assert sorted(collect_rows(df, "event_id", "copies")) == [("e", 2), ("f", 1)]


def test_skewed_patient_month_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 4_000)
    skewed_events = [
        event("kiosk", "2024-01-01", event_id=f"e{n}") for n in range(20_000)
    ]
    df = apply_storage_layout(
        spark, tmp_path, skewed_events * 2 + skewed_events[:1] * 20_000
    )
    assert dict(collect_rows(df.groupBy("copies").count())) == {2: 19_999, 20_002: 1}
    assert df.groupBy(F.spark_partition_id()).count().filter("count > 4000").isEmpty()
