"""Tests for patient features, engagement scores and score statistics."""

import math
from datetime import date

import pytest

from tests.rows import survey_response, days_ago, encounter, enrolled, event, patient
from tests.support import (
    SQL,
    assert_same_rows,
    make_df,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)
from wardlight import Calendar
from wardlight.plans import scoring
from wardlight.plans.scoring.telehealth import adoption_boxplot
from wardlight.sources.codes import MESSAGE_SENT, NO_SHOW, TELEHEALTH
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, PATIENTS, SURVEYS


def test_features_at_window_boundaries(spark, tmp_path):
    day_offsets = (-1, 90, 90, 91, 180, 181)
    events = [
        event("busy", days_ago(days), session_duration_sec=days) for days in day_offsets
    ]
    events += [
        event("busy", days_ago(7), event_type=None),
        event("busy", None, event_type=MESSAGE_SENT),
        event("busy", days_ago(-1), event_type=MESSAGE_SENT),
    ]
    rows = {
        PATIENTS: [
            enrolled("busy", days_ago(400)),
            enrolled("idle", days_ago(12)),
            enrolled("undated", None),
            enrolled("too new", days_ago(-1)),
            patient("not enrolled", portal_enrolled=False),
        ],
        EVENTS: events,
        ENCOUNTERS: [
            encounter(None, None, TELEHEALTH, status=NO_SHOW, patient_id="busy")
        ],
        SURVEYS: [
            survey_response(None, 5, "2.0", patient_id="busy"),
            survey_response(days_ago(0), 5, "5.0", patient_id="undated"),
            survey_response(days_ago(0), 5, "1.0", patient_id="not enrolled"),
        ],
    }
    features = collect_rows(
        scoring.patient_features(spark, write_tables(tmp_path, rows))
    )
    assert {row[0]: row[5:] for row in features} == {
        "busy": (400, 4, 2, (90 + 90 + 91 + 180) / 4, 4, 1, 0, 1, 1, 2.0, 7),
        "idle": (12, 0, 0, 0.0, 0, 0, 0, 0, 0, 3.5, 12),
        "undated": (None, 0, 0, 0.0, 0, 0, 0, 0, 0, 5.0, None),
    }


def test_constant_features_scale_to_zero(spark, tmp_path):
    tables = write_tables(
        tmp_path, {PATIENTS: [enrolled("a"), enrolled("undated", None)]}
    )
    assert sorted(collect_rows(scoring.engagement_score_components(spark, tables))) == [
        ("a", 1.0, 0.0, 0.0, 0.0, 40.0, "Low"),
        ("undated", None, 0.0, 0.0, 0.0, None, None),
    ]


def test_custom_weights_must_sum_to_100(spark, tmp_path):
    tables = write_tables(tmp_path, {PATIENTS: [enrolled("a")]})
    scores = scoring.engagement_score_components(
        spark, tables, weights={"recency": 100}
    )
    assert collect_rows(scores, "engagement_score", "engagement_tier") == [
        (100.0, "High")
    ]
    with pytest.raises(ValueError, match="100 points"):
        scoring.engagement_score_components(spark, tables, weights={"recency": 1})


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approximate_scores_differ_only_by_frequency_cap(spark, request, tables):
    folder = request.getfixturevalue(tables)
    approx_rows = collect_rows(scoring.engagement_scores_approx(spark, folder))
    (cap,) = {row[2] for row in approx_rows}
    counts = sorted(row[1] for row in approx_rows)
    last_index = len(counts) - 1
    assert (
        counts[math.floor(0.975 * last_index)]
        <= cap
        <= counts[math.ceil(0.985 * last_index)]
    )

    exact = {
        row[0]: row[1:5]
        for row in fetch_sql_rows(folder, SQL["engagement_score_components"])
    }
    assert len(exact) == len(approx_rows)
    for patient_id, event_count, _, score, _ in approx_rows:
        recency, _, depth, breadth = exact[patient_id]
        frequency = (min(event_count, cap) - counts[0]) / (cap - counts[0])
        if recency is None:
            assert score is None
        else:
            expected_score = 40 * recency + 30 * frequency + 20 * depth + 10 * breadth
            assert score == pytest.approx(expected_score, abs=0.05 + 1e-9)


def test_backfill_matches_per_date_scoring(spark, awkward_tables):
    month_ends = [
        date(2024, 12, 31),
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 17),
    ]
    calendar = Calendar(date(2024, 12, 15), month_ends[-1])
    columns = ("engagement_tier", "patients")
    history_df = scoring.tier_history_backfill(spark, awkward_tables, calendar)
    expected = [
        (as_of, *row)
        for as_of in month_ends
        for row in collect_rows(
            scoring.tier_distribution(spark, awkward_tables, as_of), *columns
        )
    ]
    assert_same_rows(collect_rows(history_df, "as_of_date", *columns), expected)


def test_score_on_iqr_fence_is_not_an_outlier(spark):
    scores = [9.9, 10.0, 40.0, 45.0, 50.0, 55.0, 60.0, 70.0, 90.1, None]
    schema = "engagement_score double, telehealth_visits long"
    adopters_df = make_df(spark, schema, [(score, 1) for score in scores])
    expected = ("adopters", 9, 40.0, 50.0, 60.0, 10.0, 70.0, 1, 1)
    assert collect_rows(adoption_boxplot(adopters_df)) == [expected]
