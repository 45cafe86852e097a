"""Tests for batch job outputs, reruns and recovery from partial failures."""

import csv
import json
from datetime import date, datetime
from itertools import chain

import pytest

from tests.rows import enrolled, event
from tests.support import (
    SQL,
    assert_close_count,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)
from wardlight import jobs
from wardlight.jobs.dashboard import write_document
from wardlight.jobs.extracts import KPI_LIBRARY, get_failed_extracts, sql_library
from wardlight.jobs.incremental import MonthlyActivity
from wardlight.sources.calendar import DEFAULT_CALENDAR
from wardlight.sources.schemas import (
    DEPARTMENTS,
    ENCOUNTERS,
    EVENTS,
    LANDED_LINES,
    PATIENTS,
)
from wardlight.sources.star import open_star


def read_csv_rows(directory):
    (file,) = directory.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_extracts_preserve_report_schema_and_row_order(spark, awkward_tables, tmp_path):
    jobs.kpi_extracts_publish(spark, awkward_tables, str(tmp_path))
    for extract in KPI_LIBRARY:
        report_df = extract.report(spark, awkward_tables, DEFAULT_CALENDAR)
        stored_df = extract.read(spark, str(tmp_path))
        assert stored_df.dtypes == report_df.dtypes
        rows = collect_rows(report_df)
        assert collect_rows(stored_df) == rows
        header, *csv_rows = read_csv_rows(tmp_path / extract.name)
        assert header == report_df.columns
        for field, value in zip(chain(*csv_rows), chain(*rows), strict=True):
            assert field == "" if value is None else type(value)(field) == value


@pytest.mark.parametrize(
    "failing",
    ["SELECT * FROM dim_wards", "SELECT int('dim_wards' || age) FROM dim_patients"],
)
def test_publish_skips_failed_query_and_overwrites_other_extracts(
    spark, awkward_tables, tmp_path, failing
):
    def publish(first_sql, second_sql):
        (tmp_path / "1_first.sql").write_text(first_sql)
        (tmp_path / "2_second.sql").write_text(second_sql)
        library = sql_library(str(tmp_path))
        return jobs.kpi_extracts_publish(
            spark, awkward_tables, str(tmp_path), library=library
        )

    publish("SELECT 'earlier' AS run", "SELECT 'earlier' AS run")
    status_df = publish(failing, "SELECT count(*) AS days FROM dim_date;")
    assert collect_rows(status_df.drop("error")) == [
        (1, "sql_1_first", "skipped", None, None),
        (2, "sql_2_second", "ok", 1, "days"),
    ]
    assert "dim_wards" in get_failed_extracts(status_df)["sql_1_first"]
    assert read_csv_rows(tmp_path / "sql_1_first") == [["run"], ["earlier"]]
    assert read_csv_rows(tmp_path / "sql_2_second") == [["days"], ["951"]]


def test_dashboard_writes_single_json_document_for_empty_input(
    spark, empty_tables, tmp_path
):
    jobs.dashboard_document_publish(spark, empty_tables, str(tmp_path))
    write_document(spark, str(tmp_path), str(tmp_path))
    (file,) = (tmp_path / "dashboard_document").glob("*.json")
    document = json.loads(file.read_text(encoding="utf-8"))
    assert document["tiles"][2]["sparkline"] == [None] * 12
    assert document["dept_chart"] == {"labels": [], "values": [], "month": None}
    assert document["cohort_chart"] == {"cohorts": [], "months": [], "matrix": []}
    assert document["tier_chart"]["values"] == [0, 0, 0, 0]


def test_validated_load_deduplicates_encounters_and_overwrites_both_tables(
    spark, awkward_tables, empty_tables, tmp_path
):
    def read_stored_rows():
        paths = (
            f"{tmp_path}/{status}_encounters" for status in ("valid", "quarantined")
        )
        return collect_rows(spark.read.schema(ENCOUNTERS.schema).parquet(*paths))

    jobs.encounters_validated_load(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        read_stored_rows(),
        fetch_sql_rows(awkward_tables, "SELECT DISTINCT * FROM fact_encounters"),
    )
    jobs.encounters_validated_load(spark, empty_tables, str(tmp_path))
    assert read_stored_rows() == []


def test_incremental_load_rewrites_only_affected_months(spark, tmp_path):
    activity = MonthlyActivity(spark, str(tmp_path), DEFAULT_CALENDAR)
    batches = [
        [event("a", "2024-01-01"), event("a", "2024-02-01")],
        [event("a", "2024-01-02"), event("b", "2024-01-03")],
    ]
    for revision, events in enumerate(batches, start=1):
        tables = write_tables(tmp_path / str(revision), {EVENTS: events})
        activity.apply(revision, open_star(spark, tables).read(EVENTS))
    expected = [("2024-01", 2, 3, None, 1, 2, 2), ("2024-02", 1, 1, None, 1, 1, 0)]
    assert sorted(collect_rows(activity.read())) == expected
    rewritten_df = spark.read.parquet(
        str(tmp_path / "monthly_activity/changes/revision=2")
    )
    assert collect_rows(rewritten_df, "month_start") == [(date(2024, 1, 1),)]


def test_incremental_refresh_matches_full_rebuild_as_source_grows(spark, tmp_path):
    def refresh(*new_events):
        events.extend(new_events)
        tables = write_tables(
            tmp_path / f"{len(events)}-{len(cutoffs)}", {EVENTS: events}
        )
        monthly_df = jobs.incremental_month_refresh(
            spark, tables, str(tmp_path), cutoffs=cutoffs
        )
        return sorted(
            collect_rows(monthly_df, "year_month", "active_users", "portal_events")
        )

    events = []
    cutoffs = [datetime(2026, 7, 1), datetime(2026, 8, 1)]
    assert refresh(event("a", "2026-06-20")) == [("2026-06", 1, 1)]
    june = ("2026-06", 2, 2)
    assert refresh(event("b", "2026-06-20"), event("a", "2026-08-03")) == [
        june,
        ("2026-08", 1, 1),
    ]
    out_of_order_events = event("a", "2026-08-01"), event(
        "c", "2026-08-04", received_at=None
    )
    assert refresh(event("b", "2026-08-03"), *out_of_order_events) == [
        june,
        ("2026-08", 3, 4),
    ]
    cutoffs.append(datetime(2026, 8, 2))
    assert refresh() == [june, ("2026-08", 3, 4)]
    cutoffs.append(datetime(2026, 7, 15))
    with pytest.raises(ValueError, match="have closed"):
        refresh()


def test_score_refresh_reports_movement_per_patient(spark, tmp_path):
    patients = [enrolled("fading"), enrolled("rising"), enrolled("undated", None)]
    rows_by_table = {
        PATIENTS: [*patients, enrolled("newcomer", "2025-01-01"), enrolled("silent")],
        EVENTS: [event("fading", "2024-06-30"), event("rising", "2025-06-30")],
    }
    dates = [date(2024, 6, 30), date(2025, 6, 30)]
    refreshed_df = jobs.scores_refresh_upsert(
        spark, write_tables(tmp_path, rows_by_table), as_of_dates=dates
    )
    assert dict(collect_rows(refreshed_df, "patient_id", "movement")) == {
        "fading": "down",
        "rising": "up",
        "silent": "same",
        "newcomer": "new",
        "undated": "unknown",
    }


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_sketch_estimates_are_within_tolerance_for_every_period(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact_counts = {
        row[:4]: row[4]
        for row in fetch_sql_rows(tables_dir, SQL["active_patients_by_period"])
    }
    estimates = collect_rows(jobs.active_patients_approx_rollup(spark, tables_dir))
    assert len(estimates) == len(exact_counts)
    for *key, estimate in estimates:
        assert_close_count(estimate, exact_counts.pop(tuple(key)))
