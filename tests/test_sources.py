"""Tests for readers, writers and persisted tables."""

import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests.rows import event
from tests.support import (
    SQL,
    assert_matches_sql,
    make_df,
    collect_rows,
    write_tables,
)
from wardlight import register_views
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import read_csv, read_source_csv, write_csv
from wardlight.sources.folders import materialize, output_folder, shared_folder
from wardlight.sources.schemas import DEPARTMENTS, EVENTS, LANDED_LINES, SURVEYS

KEY_VALUE_SCHEMA = "k string, v int"

# Synthetic strings that CSV dialects tend to corrupt.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '"quoted"',
    'ends in a quote"',
    '""',
    "back\\slash\\",
    '\\"',
    "  padded\t",
    " ",
    "#not a comment",
    "null",
    "\\N",
    "Pédiatrie \U0001f3e5 ",
]
LINE_BREAKS = ["two\nlines", "old\rmac", "dos\r\nlines", "\n"]


def test_date_dimension_matches_sql(spark, empty_tables):
    assert_matches_sql(
        DEFAULT_CALENDAR.date_dimension(spark), empty_tables, SQL["calendar_days"]
    )


def test_calendar_includes_partial_first_and_last_months(spark):
    calendar = Calendar(date(2023, 12, 31), date(2024, 2, 1))
    months = [(date(2023, 12, 1),), (date(2024, 1, 1),), (date(2024, 2, 1),)]
    assert collect_rows(calendar.months(spark)) == months
    assert calendar.month_count == 3
    assert calendar.last_months(2) == Calendar(date(2024, 1, 1), calendar.end)
    assert calendar.last_months(3) == calendar.last_months(30) == calendar


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize("texts", [EDGE_CASE_STRINGS, LINE_BREAKS])
def test_csv_round_trip_preserves_strings(spark, tmp_path, texts):
    rows = [(text, None, text) for text in texts] + [tuple(DEPARTMENTS.columns)]
    write_csv(make_df(spark, DEPARTMENTS.schema.toDDL(), rows), str(tmp_path / "t"))
    assert (
        collect_rows(read_csv(spark, str(tmp_path / "t"), DEPARTMENTS.schema)) == rows
    )
    assert (
        collect_rows(read_source_csv(spark, str(tmp_path / "t"), DEPARTMENTS)) == rows
    )


def test_read_csv_rejects_incomplete_extract(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("k,v\na,1\n")
    with pytest.raises(FileNotFoundError, match="not fully written"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))


def test_source_csv_matches_columns_by_name_and_adds_file_mtime(spark, tmp_path):
    file = tmp_path / "events.csv"
    header = (
        "patient_id,event_id,event_date,event_type,session_duration_sec,device_type"
    )
    file.write_text(
        f"\N{BYTE ORDER MARK}{header}\r\np,e,2024-02-29,login,15,\r\n", "utf-8"
    )
    os.utime(file, (86_400, 86_400))
    expected = [("e", "p", date(2024, 2, 29), "login", 15, None, datetime(1970, 1, 2))]
    assert collect_rows(read_source_csv(spark, str(file), EVENTS)) == expected


def test_multiline_file_leaves_other_files_splittable(spark, tmp_path):
    header = ",".join(DEPARTMENTS.columns)
    (tmp_path / "with breaks.csv").write_text(header + '\nd,"two\nlines",' * 500)
    (tmp_path / "plain.csv").write_text(header + "\nd,Heart," * 500)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    df = read_source_csv(session, str(tmp_path), DEPARTMENTS)
    rows = collect_rows(
        df.selectExpr("department_name", "spark_partition_id() AS task")
    )
    assert sorted(name for name, _ in rows) == ["Heart"] * 500 + ["two\nlines"] * 500
    assert len({partition_id for name, partition_id in rows if name == "Heart"}) > 3


def test_source_csv_rejects_mismatched_columns(spark, tmp_path):
    file = tmp_path / "departments.csv"
    file.write_text("department_id,name\nd,Heart\n")
    with pytest.raises(ValueError, match="has the columns"):
        read_source_csv(spark, str(file), DEPARTMENTS)


def test_source_csv_fails_on_type_mismatch(spark, tmp_path):
    file = tmp_path / "answers.csv"
    file.write_text(",".join(SURVEYS.columns) + "\ns,p,2024-01-01,ten,4.0\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_source_csv(spark, str(file), SURVEYS).collect()


def test_views_deduplicate_rows(spark, tmp_path):
    events = [event("p", "2024-01-06", event_id="e")] * 3
    register_views(spark, write_tables(tmp_path, {EVENTS: events}))
    query = "SELECT day_of_week FROM fact_portal_engagement JOIN dim_date ON event_date = date_key"
    assert collect_rows(spark.sql(query)) == [("Saturday",)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(5))
    assert any(Path(checkpoint_dir).rglob("part-*"))
    assert materialized_df.count() == 5
    assert output_folder(spark, None).startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
