"""Single source of truth for KPI formulas.

An *additive measure* is an integer per fact row that can be summed across rows, groups and
micro-batches. Every rate and mean is a ratio of these, computed only after the final aggregation.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.ratios import percent, ratio, rounded_ratio
from wardlight.sources import codes
from wardlight.sources.schemas import (
    ENCOUNTERS,
    EVENTS,
    PATIENTS,
    RESPONSES,
    SCORES,
    SURVEYS,
    Table,
)

# Row-level SQL expression for each additive measure, by table. Nulls are ignored when summed.
ADDITIVE_MEASURES = {
    EVENTS: {
        "portal_events": "1",
        "session_seconds": "session_duration_sec",
        "timed_events": "int(session_duration_sec IS NOT NULL)",
    },
    ENCOUNTERS: {
        "total_encounters": "1",
        "in_person_visits": f"int(encounter_type = '{codes.IN_PERSON}')",
        "telehealth_visits": f"int(encounter_type = '{codes.TELEHEALTH}')",
        "no_shows": f"int(status = '{codes.NO_SHOW}')",
        "in_person_no_shows": (
            f"int(status = '{codes.NO_SHOW}' AND encounter_type = '{codes.IN_PERSON}')"
        ),
    },
    SURVEYS: {
        "survey_responses": "1",
        "promoters": f"int(nps_score >= {codes.LOWEST_PROMOTER_SCORE})",
        "detractors": f"int(nps_score <= {codes.HIGHEST_DETRACTOR_SCORE})",
        "csat_tenths": "int(csat_score * 10)",
        "csat_answers": "int(csat_score IS NOT NULL)",
    },
    RESPONSES: {
        "campaign_touches": "1",
        "campaign_engaged": "int(engaged_flag)",
    },
    PATIENTS: {
        "all_patients": "1",
        "enrolled_patients": "int(portal_enrolled)",
    },
    SCORES: {
        "scored_patients": "1",
        "high_patients": "int(engagement_tier = 'High')",
        "score_tenths": "int(rint(engagement_score * 10))",
        "known_scores": "int(engagement_score IS NOT NULL)",
    },
}


def additive_measure_columns(table: Table, *names: str) -> list[Column]:
    """Return row-level columns for the named additive measures of `table` (all by default)."""
    return [
        F.expr(ADDITIVE_MEASURES[table][name]).alias(name)
        for name in names or ADDITIVE_MEASURES[table]
    ]


def weighted_count(condition: Column) -> Column:
    """Return a weighted `count_if` aggregate, where the `weight` column cancels out duplicates."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


@dataclass(frozen=True)
class RatioMetric:
    """A KPI ratio of two expressions over summed additive measures; null on a zero denominator."""

    numerator: str
    denominator: str

    @property
    def tallies(self) -> list[str]:
        return re.findall(r"[a-z_]+", f"{self.numerator} {self.denominator}")

    def exact(self) -> Column:
        return ratio(F.expr(self.numerator), F.expr(self.denominator))

    def rounded(self, digits: int) -> Column:
        return rounded_ratio(F.expr(self.numerator), F.expr(self.denominator), digits)

    def percent(self) -> Column:
        return percent(F.expr(self.numerator), F.expr(self.denominator))


AVG_SESSION = RatioMetric("session_seconds", "timed_events")
TELEHEALTH_ADOPTION = RatioMetric(
    "telehealth_visits", "telehealth_visits + in_person_visits"
)
NO_SHOW_RATE = RatioMetric("no_shows", "in_person_visits")
NPS = RatioMetric("100 * (promoters - detractors)", "survey_responses")
AVG_CSAT = RatioMetric("csat_tenths", "10 * csat_answers")
CAMPAIGN_RATE = RatioMetric("campaign_engaged", "campaign_touches")
