"""Measure definitions available to report pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions import metrics
from wardlight.functions.metrics import RatioMetric

ROLLING_MONTHS = 3

# Each measure is either the name of an aggregate column or a ratio of aggregates.
MEASURES: dict[str, str | RatioMetric] = {
    "active_patients": "active_patients",
    "portal_events": "portal_events",
    "avg_session_sec": metrics.AVG_SESSION,
    "all_patients": "all_patients",
    "enrolled_patients": "enrolled_patients",
    "participation_rate": RatioMetric("active_patients", "all_patients"),
    "mau_mom_growth": RatioMetric(
        "active_patients - prior_active_patients", "prior_active_patients"
    ),
    "rolling_avg_daily_active": RatioMetric("rolling_patient_days", "rolling_days"),
    "scored_patients": "scored_patients",
    "avg_engagement_score": RatioMetric("score_tenths", "10 * known_scores"),
    "high_patients": "high_patients",
    "high_share": RatioMetric("high_patients", "scored_patients"),
    "total_encounters": "total_encounters",
    "telehealth_visits": "telehealth_visits",
    "in_person_visits": "in_person_visits",
    "no_shows": "no_shows",
    "telehealth_adoption": metrics.TELEHEALTH_ADOPTION,
    "no_show_rate": metrics.NO_SHOW_RATE,
    "in_person_no_show_rate": RatioMetric("in_person_no_shows", "in_person_visits"),
    "survey_responses": "survey_responses",
    "promoters": "promoters",
    "detractors": "detractors",
    "nps": metrics.NPS,
    "avg_csat": metrics.AVG_CSAT,
    "campaign_touches": "campaign_touches",
    "campaign_engaged": "campaign_engaged",
    "engagement_rate": metrics.CAMPAIGN_RATE,
}

# Measures scoped to the dates within a period, which support year-to-date and prior-year variants.
PERIOD_MEASURES = (
    *("active_patients", "portal_events", "avg_session_sec", "participation_rate"),
    *(
        "total_encounters",
        "telehealth_visits",
        "in_person_visits",
        "telehealth_adoption",
    ),
    *("no_shows", "no_show_rate"),
    *("survey_responses", "promoters", "detractors", "nps", "avg_csat"),
    *("campaign_touches", "campaign_engaged", "engagement_rate"),
)


def required_aggregates(measures: list[str]) -> set[str]:
    formulas = (MEASURES[name] for name in measures)
    return {
        agg
        for f in formulas
        for agg in (f.tallies if isinstance(f, RatioMetric) else [f])
    }


def measure_expression(measure: str) -> Column:
    """Return the expression that computes a measure from its aggregate columns."""
    formula = MEASURES[measure]
    return formula.exact() if isinstance(formula, RatioMetric) else F.col(formula)
