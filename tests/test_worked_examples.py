"""Check reports on a small clinic dataset against values hand-calculated from their definitions.

The dataset is synthetic. It covers missing months, null groups, duplicate rows, ties and zero
denominators. As of the calendar's end, patient a scores 90, b scores 20 and d has no score.
"""

import pytest

from tests.rows import (
    survey_response,
    campaign,
    days_ago,
    department,
    encounter,
    enrolled,
    event,
    landed_file,
    campaign_touch,
)
from tests.support import assert_same_rows, collect_rows, write_tables
from wardlight.plans import scoring
from wardlight.sources import schemas
from wardlight.sources.codes import IN_PERSON, NO_SHOW, TELEHEALTH
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, PATIENTS, RESPONSES, SURVEYS


def named(columns, *rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


CLINIC = {
    schemas.DEPARTMENTS: [
        department(key, key.title()) for key in ("heart", "lung", "quiet")
    ],
    schemas.PROVIDERS: named(
        schemas.PROVIDERS.columns,
        ("doc", "Doc", None, "North", False),
        ("nurse", "Nurse", None, None, True),
    ),
    PATIENTS: named(
        PATIENTS.columns[:-1],
        (
            "a",
            70,
            None,
            "North",
            "Medicare",
            "heart",
            1,
            "2020-01-01",
            True,
            "2024-01-01",
        ),
        (
            "b",
            30,
            None,
            "North",
            "Medicaid",
            "heart",
            0,
            "2024-03-31",
            True,
            "2024-02-01",
        ),
        ("c", 65, None, None, None, "lung", None, "2026-08-20", False, None),
        ("d", None, None, "north", "Medicare", "closed", None, None, True, None),
    ),
    EVENTS: named(
        EVENTS.sent_columns,
        *[("e1", "a", "2024-01-06", "login", 10, "Phone")] * 2,
        ("e2", "a", "2024-01-08", "login", 20, "Phone"),
        ("e3", "b", "2024-01-08", "login", None, "Phone"),
        ("e4", "a", "2024-03-01", "LOGIN", 60, ""),
        ("e5", None, "2024-03-01", "login", 30, None),
        ("e6", "ghost", "2024-03-04", "login", None, None),
        ("e7", "a", "2025-01-06", "login", 40, "Phone"),
        ("e8", "c", "2025-03-03", "login", 50, None),
        ("e9", "a", "2026-08-08", "login", 70, "Phone"),
        ("e10", "a", "2026-08-09", "login", None, None),
        ("e11", "a", None, "LOGIN", None, None),
        ("e12", "a", "2023-12-31", None, None, None),
        ("e13", "b", "2026-05-08", "login", None, "Phone"),
    ),
    ENCOUNTERS: named(
        ENCOUNTERS.columns,
        *[("v1", "a", "doc", "heart", "2024-01-10", IN_PERSON, NO_SHOW)] * 2,
        ("v2", "a", "doc", "heart", "2024-01-11", TELEHEALTH, NO_SHOW),
        ("v3", "b", "doc", "heart", "2024-01-12", IN_PERSON, "Completed"),
        ("v4", "b", "doc", "heart", "2024-01-13", IN_PERSON, "no-show"),
        ("v5", "c", "nurse", "lung", "2024-04-01", "Lab Work", "Completed"),
        ("v6", "a", "stranger", "closed", "2025-01-01", TELEHEALTH, "Completed"),
    ),
    SURVEYS: [
        survey_response("2024-01-15", 9, "5.0", patient_id="a"),
        survey_response("2024-01-16", None, "4.0", patient_id="a"),
        survey_response("2024-03-01", 6, patient_id="b"),
        survey_response("2025-01-02", 11, "0.0", survey_id="odd"),
    ],
    schemas.CAMPAIGNS: [
        campaign("all", channel="Text", start_date="2024-01-07", end_date="2024-01-31"),
        campaign("old", target_segment="65+", target_department_id="lung"),
        campaign("none", target_department_id="quiet"),
        campaign("Idle", target_segment="Chronic Condition"),
        campaign("unsent", target_department_id="heart"),
    ],
    # Per-touch lifts are -1, 1, 1, 1, 1, 0 and 0; the last touch has a null patient ID.
    RESPONSES: [
        *[campaign_touch("all", "a", "2024-01-07", engaged_flag=True, response_id="r1")]
        * 2,
        campaign_touch("all", "a", "2024-02-20", engaged_flag=True, response_id="r2"),
        campaign_touch("all", "b", "2024-01-08"),
        campaign_touch(
            "all", "ghost", "2024-02-10", engaged_flag=False, response_id="r4"
        ),
        campaign_touch("old", "c", "2025-03-01", engaged_flag=True),
        campaign_touch("none", "d", "2024-01-01"),
        campaign_touch("Idle", "d", "2024-01-01"),
        campaign_touch("gone", None, None, engaged_flag=True),
    ],
    schemas.CAMPAIGN_GOALS: named(
        schemas.CAMPAIGN_GOALS.columns,
        (9, "all", "2024-01-01", "99.0", "9.00"),
        (1, "all", "2024-01-02", "10.0", "0.10"),
        (2, "all", "2024-01-02", "66.7", "0.60"),
        (3, "old", "2024-01-01", None, "-0.10"),
        (4, "none", "2024-01-01", "20.0", None),
        (5, "idle", "2024-01-01", "20.0", "0.10"),
        (6, "unsent", "2024-01-01", "0.0", "0.10"),
    ),
    schemas.LANDED_LINES: [
        *landed_file(EVENTS, 1, "x,,,,,", "", "x,,,,,"),
        *landed_file(EVENTS, 2, "", "x,,,,,")[1:],
        *landed_file(PATIENTS, 3, "x,,,,,"),
        *landed_file(ENCOUNTERS, 4),
    ],
}

JANUARY = (2024, 1, "January", "2024-01", "2024-Q1")


def test_score_strata_and_outliers_match_hand_calculated_values(spark, tmp_path):
    # The score drops 2 points per 9 days since the event. A patient with no events scores 0.
    scores = {"a": 90, "b": 86, "c": 88, "d": 84, "e": 90, "f": 86}
    rows = {
        PATIENTS: [
            *(enrolled(key, days_ago(365), chronic_condition_flag=1) for key in "abcd"),
            *(enrolled(key, days_ago(364)) for key in ("e", "f", "silent")),
        ],
        EVENTS: [
            event(key, days_ago((90 - score) // 2 * 9)) for key, score in scores.items()
        ],
        ENCOUNTERS: [encounter(None, None, TELEHEALTH, patient_id=key) for key in "ab"],
    }
    tables = write_tables(tmp_path, rows)
    assert_same_rows(
        collect_rows(scoring.telehealth_test_by_stratum(spark, tables)),
        [
            (1, 1, 2, 2, 88.0, 86.0, 0.5**0.5, 2.0, 1 - 0.2**0.5, False),
            (None, 0, 0, 3, None, 176 / 3, None, None, None, None),
        ],
    )
    outliers_df = scoring.telehealth_score_outliers(spark, tables)
    assert collect_rows(outliers_df) == [("non_adopters", "silent", 0.0, "low")]
