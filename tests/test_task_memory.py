"""Check that per-task memory stays bounded regardless of file split size or patient count."""

import json
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from wardlight import jobs
from wardlight.operators import copies, joins
from wardlight.plans import measures, scoring
from wardlight.plans.measures.context import Context
from wardlight.sources.calendar import DEFAULT_CALENDAR
from wardlight.sources.schemas import EVENTS, PATIENTS, SOURCE_TABLES, SURVEYS
from wardlight.sources.star import DataFrameSource, open_star

ROWS, FLOOD = 600_000, 100_000
MAX_TASK_BYTES = 24_000_000
AUGUST = date(2026, 8, 1)
BY_REGION = Context(by={"region": "dim_patients.region"})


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
        "spark.sql.shuffle.partitions": "2",
    }


@pytest.fixture
def peak_task_bytes(spark, event_log, monkeypatch):
    """Return a callable giving the peak execution memory of any task since the test began."""
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 50_000)
    (log_file,) = event_log.glob("local-*")
    offset = log_file.read_bytes().rfind(b"\n") + 1

    def get_peak_bytes():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        events = [
            json.loads(line)
            for line in log_file.read_bytes()[offset:].split(b"\n")[:-1]
        ]
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return max(metrics["Peak Execution Memory"] for metrics in task_metrics)

    return get_peak_bytes


def make_single_partition_df(spark, table, size, **values):
    """Map the table name to a single-partition DataFrame, with unspecified columns set to null."""
    columns = (
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in table.schema
    )
    return {table.name: spark.range(size, numPartitions=1).select(*columns)}


@pytest.fixture
def surveyed(spark, empty_tables):
    """Build surveys split evenly between promoters and detractors, plus many duplicates of one."""
    row_id = F.when(F.col("id") < ROWS, F.col("id")).otherwise(0)
    values = {"survey_date": date(2026, 8, 1), "nps_score": 10 - row_id % 2 * 10}
    surveys = make_single_partition_df(
        spark, SURVEYS, ROWS + FLOOD, survey_id=row_id, patient_id="p", **values
    )
    patients = make_single_partition_df(
        spark, PATIENTS, 1, patient_id="p", region="Coastal"
    )
    return DataFrameSource(spark, surveys | patients, open_star(spark, empty_tables))


def test_measures_deduplicate_with_bounded_memory(spark, surveyed, peak_task_bytes):
    scorecard = measures.measures_any_context(
        spark, surveyed, measures=["nps"], context=BY_REGION
    )
    assert collect_rows(scorecard) == [("Coastal", 0)]
    assert peak_task_bytes() < MAX_TASK_BYTES


def test_tier_history_sizes_tasks_by_patient_months(
    spark, empty_tables, peak_task_bytes
):
    size = ROWS // DEFAULT_CALENDAR.month_count
    enrollment = {"portal_enrolled": True, "portal_signup_date": DEFAULT_CALENDAR.start}
    patients = make_single_partition_df(
        spark, PATIENTS, size, patient_id=F.col("id"), **enrollment
    )
    source = DataFrameSource(spark, patients, open_star(spark, empty_tables))
    monthly_df = (
        scoring.tier_history_backfill(spark, source)
        .groupBy("as_of_date")
        .sum("patients")
    )
    assert [count for _, count in collect_rows(monthly_df)] == [
        size
    ] * DEFAULT_CALENDAR.month_count
    assert peak_task_bytes() < MAX_TASK_BYTES


def test_time_measures_deduplicate_with_bounded_memory(
    spark, surveyed, peak_task_bytes
):
    yearly_df = measures.time_intelligence_any_context(
        spark, surveyed, measures=["nps"], context=BY_REGION, grain="year"
    )
    assert collect_rows(yearly_df.dropna(subset=["value"]), "value", "ytd_value") == [
        (0, 0)
    ]
    assert peak_task_bytes() < MAX_TASK_BYTES


def active_patients(spark, size):
    """Build a single-partition events table with two events per patient in the same month."""
    values = {
        "event_id": F.col("id"),
        "patient_id": F.col("id") % size,
        "event_date": AUGUST,
    }
    return make_single_partition_df(spark, EVENTS, 2 * size, **values)


def test_time_measures_sum_many_patients_with_bounded_memory(
    spark, empty_tables, peak_task_bytes
):
    size = ROWS // 2
    patients = make_single_partition_df(
        spark, PATIENTS, size, patient_id=F.col("id"), region="Coastal"
    )
    source = DataFrameSource(
        spark, active_patients(spark, size) | patients, open_star(spark, empty_tables)
    )
    with patch.object(joins, "MAX_BROADCAST_BYTES", 1_000_000):
        monthly_df = measures.time_intelligence_any_context(
            spark,
            source,
            measures=["active_patients", "portal_events"],
            context=BY_REGION,
        )
    rows = collect_rows(
        monthly_df.filter("year_month = '2026-08'"), "measure", "value", "ytd_value"
    )
    assert rows == [("active_patients", size, size), ("portal_events", ROWS, ROWS)]
    assert peak_task_bytes() < MAX_TASK_BYTES


def test_warehouse_load_checks_stored_keys_with_bounded_memory(
    spark, tmp_path, peak_task_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    for table in SOURCE_TABLES:
        lines = (
            [f"s{n},p{n},{AUGUST},," for n in range(ROWS)] if table is SURVEYS else []
        )
        (tmp_path / f"{table.name}.csv").write_text(
            "\n".join([",".join(table.columns), *lines])
        )
    summary_df = jobs.load_warehouse(
        session, str(tmp_path), str(tmp_path / "warehouse")
    )
    assert (
        dict(collect_rows(summary_df, "table_name", "rows_loaded"))[SURVEYS.name]
        == ROWS
    )
    assert peak_task_bytes() < MAX_TASK_BYTES
