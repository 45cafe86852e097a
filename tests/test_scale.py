"""Scalability tests for query plans: balanced shuffles, equi-joins and pruned scans.

The session is configured to simulate large tables. Per-task metrics come from Spark's event log.
"""

import json
import re

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables
from wardlight import jobs, streaming
from wardlight.operators import joins
from wardlight.plans import campaigns, measures, quality, risk, scoring
from wardlight.sources.schemas import (
    CAMPAIGNS,
    EVENTS,
    FACTS,
    LANDED_LINES,
    PATIENTS,
    RESPONSES,
)
from wardlight.sources.star import open_star

HOT_KEY_ROWS = 20_000
SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def event_log(tmp_path_factory):
    return tmp_path_factory.mktemp("event_log")


@pytest.fixture(scope="module")
def spark_settings(event_log):
    return {
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(event_log),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    """Write fact tables skewed by exact duplicates and by distinct rows for one patient and date.

    Each kind of skew adds HOT_KEY_ROWS rows per fact. The distinct encounters each have a
    different provider.
    """
    rows_by_table = generate_edge_case_rows()
    rows_by_table[PATIENTS].append({"patient_id": "kiosk", "portal_enrolled": True})
    for fact in FACTS:
        base_row = next(
            row
            for row in rows_by_table[fact]
            if None not in row.values() and len(str(row)) < 999
        )
        hot_row = base_row | {"patient_id": "kiosk", fact.date_column: "2026-08-01"}
        rows_by_table[fact] += [hot_row | {fact.key: "copied"}] * HOT_KEY_ROWS
        rows_by_table[fact] += [
            hot_row | {fact.key: f"hot{n}", "provider_id": str(n)}
            for n in range(HOT_KEY_ROWS)
        ]
    duplicate_line = rows_by_table[LANDED_LINES][1] | {
        "line_text": "copied,kiosk,2026-08-01,login,5,Phone"
    }
    rows_by_table[LANDED_LINES] += [
        duplicate_line | {"line_id": -1 - n} for n in range(HOT_KEY_ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("skewed"), rows_by_table)


@pytest.fixture
def assert_work_was_spread(spark, event_log, monkeypatch):
    """Return a function that asserts no shuffle skew or slow operators since the test started."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    (log_file,) = event_log.glob("local-*")
    start_offset = log_file.read_bytes().rfind(b"\n") + 1

    def check_event_log():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        events = [
            json.loads(line)
            for line in log_file.read_bytes()[start_offset:].split(b"\n")[:-1]
        ]
        plans = "".join(event.get("physicalPlanDescription", "") for event in events)
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert "Exchange" in plans
        assert not SLOW_OPERATORS.findall(plans)
        assert (
            max(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
                for metrics in task_metrics
            )
            < HOT_KEY_ROWS
        )

    return check_event_log


@pytest.mark.parametrize(
    "report",
    [
        campaigns.campaign_audience_coverage,
        jobs.encounters_validated_load,
        jobs.incremental_month_refresh,
        measures.date_hierarchy_rollup,
        measures.department_lead_operations,
        measures.global_filter_cube,
        measures.kpis_by_engagement_tier,
        measures.measures_any_context,
        measures.rolling_three_month_activity,
        measures.same_period_last_year,
        measures.time_intelligence_any_context,
        quality.dq_cross_table_rules,
        quality.dq_duplicate_keys,
        quality.dq_orphan_references,
        quality.kpi_reconciliation,
        risk.risk_model_inputs,
        scoring.tier_history_backfill,
    ],
)
def test_reports_avoid_shuffle_skew(
    spark, skewed_tables, assert_work_was_spread, report
):
    report(spark, skewed_tables).write.format("noop").mode("overwrite").save()
    assert_work_was_spread()


def test_streaming_queries_avoid_shuffle_skew(
    spark, skewed_tables, assert_work_was_spread, tmp_path
):
    streams = {
        fact.name: spark.readStream.schema(fact.schema).parquet(
            f"{skewed_tables}/{fact.name}.*"
        )
        for fact in FACTS
    }
    events_df = streams[EVENTS.name]
    responses_df = streams[RESPONSES.name]
    campaigns_df = open_star(spark, skewed_tables).read(CAMPAIGNS)
    streaming.start_executive_summary(streams, str(tmp_path)).wait()
    streaming.start_daily_activity(events_df, str(tmp_path)).wait()
    streaming.start_patient_recency(events_df, str(tmp_path)).wait()
    streaming.start_campaign_lift(
        responses_df, events_df, campaigns_df, str(tmp_path)
    ).wait()
    assert_work_was_spread()


def test_skew_check_detects_skewed_join(spark, skewed_tables, assert_work_was_spread):
    star = open_star(spark, skewed_tables)
    star.read(EVENTS).distinct().join(star.read(PATIENTS), "patient_id").count()
    with pytest.raises(AssertionError):
        assert_work_was_spread()
