"""Check that streaming results match batch results regardless of micro-batching and restarts."""

from itertools import count

import pytest
from tests.rows import campaign, days_ago, event, landed_file, campaign_touch
from tests.support import (
    collect_rows,
    write_rows,
    write_tables,
)
from wardlight import streaming
from wardlight.sources.schemas import (
    CAMPAIGNS,
    DEPARTMENTS,
    ENCOUNTERS,
    EVENTS,
    FACTS,
    LANDED_LINES,
    RESPONSES,
)
from wardlight.sources.star import open_star


class StreamingHarness:
    """Landing directory, static tables and output directory for one streaming job."""

    def __init__(self, spark, folder, static_tables):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        self.table = open_star(spark, static_tables).read
        self._file_numbers = count()
        for table in (*FACTS, LANDED_LINES):
            (folder / table.name).mkdir()

    def land(self, table, rows):
        """Stage a file and rename it atomically, so a running job never reads a partial write."""
        staged_file = self.folder / f"{next(self._file_numbers)}.parquet"
        write_rows(staged_file, table, rows)
        staged_file.rename(self.folder / table.name / staged_file.name)

    def feed(self, table):
        return streaming.read_feed(self.spark, str(self.folder), table)


@pytest.fixture
def site(spark, tmp_path, awkward_tables):
    return StreamingHarness(spark, tmp_path, awkward_tables)


def test_month_with_only_anonymous_events_has_no_active_users(site):
    site.land(EVENTS, [event(None, "2024-01-01")])
    monthly_df = streaming.start_monthly_activity(site.feed(EVENTS), site.output).wait()
    assert collect_rows(monthly_df, "rows_received", "approx_active_users") == [(1, 0)]


def test_future_dated_event_is_counted_without_closing_daily_windows(site):
    future_event = event("a", "2026-08-08", received_at="1970-01-01")
    for row in (future_event, event("a", "2024-01-02"), event("b", "2024-01-02")):
        site.land(EVENTS, [row])
        daily_df = streaming.start_daily_activity(site.feed(EVENTS), site.output).wait()
    assert sorted(collect_rows(daily_df, "portal_events", "active_patients")) == [
        (1, 1),
        (2, 2),
    ]


def test_late_arriving_file_is_counted_once(spark, site):
    resent = event("a", "2024-01-01", event_id="resent")
    delayed = [
        event("b", "2024-01-01"),
        event("c", "2024-01-01", received_at="2024-02-01"),
        resent,
    ]
    for rows in (
        [resent],
        [event("a", "2024-03-01")],
        [event("a", "2024-03-02")],
        delayed,
    ):
        site.land(EVENTS, rows)
        daily_df = streaming.start_daily_activity(site.feed(EVENTS), site.output).wait()
    assert sorted(collect_rows(daily_df))[0][1:] == (2, 2, None, 1)
    assert collect_rows(
        spark.read.parquet(f"{site.output}/late_events"), "patient_id"
    ) == [("c",)]


def test_ingest_does_not_reread_loaded_events_in_later_batches(site):
    for file_number in (1, 2):
        lines = [
            f"{key},p{file_number},,,,"
            for key in ("eve1", "again", f"only{file_number}")
        ]
        site.land(LANDED_LINES, landed_file(EVENTS, file_number, *lines))
        job = streaming.start_event_ingest(
            site.feed(LANDED_LINES), site.table(EVENTS), site.output
        )
        ingested_df = job.wait()
        for file in site.folder.glob("output/ingested_events/revision=0/*.parquet"):
            file.write_text("corrupted by the test, so that any later read fails")
    expected = [("again", "p1"), ("only1", "p1"), ("only2", "p2")]
    assert sorted(collect_rows(ingested_df, "event_id", "patient_id")) == expected


def test_late_event_splits_inactivity_gap_in_running_job(site):
    def process_events(*day_offsets):
        site.land(EVENTS, [event("a", days_ago(offset)) for offset in day_offsets])
        job.queries[0].processAllAvailable()
        return collect_rows(job.current(), "comebacks", "is_silent")

    job = streaming.start_patient_recency(
        site.feed(EVENTS), site.output, every="1 second"
    )
    try:
        assert process_events(181, 121, 60) == [(1, True)]
        assert process_events(100) == [(0, True)]
    finally:
        job.stop()


def test_inactivity_tracks_as_of_date_without_new_events(site):
    def collect_recency(as_of):
        job = streaming.start_patient_recency(site.feed(EVENTS), site.output, as_of)
        return collect_rows(
            job.wait(), "active_days", "days_since_last_active", "is_silent"
        )

    site.land(EVENTS, [event("a", days_ago(100)), event("a", days_ago(5))])
    assert collect_recency(days_ago(101)) == []
    assert collect_recency(days_ago(41)) == [(1, 59, False)]
    assert collect_recency(days_ago(40)) == [(1, 60, True)]
    assert collect_recency(days_ago(0)) == [(2, 5, False)]


def test_starting_job_leaves_session_conf_unchanged(spark, site):
    original_conf = spark.conf.getAll
    streaming.start_monthly_activity(site.feed(EVENTS), site.output).wait()
    assert spark.conf.getAll == original_conf


def start_lift_stream(harness):
    feeds = harness.feed(RESPONSES), harness.feed(EVENTS)
    return streaming.start_campaign_lift(
        *feeds, harness.table(CAMPAIGNS), harness.output
    )


def test_campaign_lift_counts_matches_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingHarness(
        spark,
        tmp_path,
        write_tables(tmp_path / "standing", {CAMPAIGNS: [campaign("c")]}),
    )
    steps = [
        (EVENTS, event("a", days_ago(130)), []),
        (RESPONSES, campaign_touch("c", "a", days_ago(100)), [("c", 1, 1, 0, 0, -1.0)]),
        (EVENTS, event("a", days_ago(70)), [("c", 1, 1, 1, 1, 0.0)]),
        (EVENTS, event("a", days_ago(100)), [("c", 1, 1, 2, 1, 1.0)]),
        (RESPONSES, campaign_touch("c", "a", days_ago(100)), [("c", 2, 2, 4, 2, 1.0)]),
    ]
    for table, row, expected in steps:
        harness.land(table, [row])
        assert collect_rows(start_lift_stream(harness).wait()) == expected


def test_loaded_events_are_not_read_as_stream_input(site):
    lines = landed_file(EVENTS, 1, "eve1,p,,,,", "new,p,,,,")
    site.land(LANDED_LINES, lines)
    job = streaming.start_event_ingest(
        site.feed(LANDED_LINES), site.table(EVENTS), site.output
    )
    assert collect_rows(job.wait(), "event_id") == [("new",)]
    (progress,) = job.queries[0].recentProgress
    assert progress.numInputRows <= len(lines)
    assert not progress.stateOperators
