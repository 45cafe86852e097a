"""Measure tables for the standard report pages."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bands import nps_category
from wardlight.plans.measures.access import apply_row_level_security
from wardlight.plans.measures.context import Attribute, Context
from wardlight.plans.measures.evaluation import evaluate
from wardlight.plans.measures.library import MEASURES, PERIOD_MEASURES
from wardlight.plans.measures.over_time import GRAINS, TIME_PREFIXES
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import DATES
from wardlight.sources.star import Source, open_star

# Group by quarter and department, excluding null insurance types, provider regions and channels.
DEPARTMENT_SCORECARD = Context(
    by={
        "quarter": "dim_date.quarter",
        "department_name": "dim_departments.department_name",
    },
    filters={
        "dim_patients.insurance_type": F.isnotnull,
        "dim_providers.region": F.isnotnull,
        "dim_campaigns.channel": F.isnotnull,
    },
)


def measures_any_context(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = DEFAULT_CALENDAR,
    measures: Sequence[str] = tuple(MEASURES),
    context: Context = DEPARTMENT_SCORECARD,
    user: str | None = None,
) -> DataFrame:
    """Evaluate measures in a filter context, defaulting to the full department scorecard.

    If `user` is given, row-level security limits the data to that lead's granted departments.
    """
    star = open_star(spark, source)
    if user is not None:
        context = apply_row_level_security(star, user, context)
    return evaluate(spark, star, measures, context, calendar)


def time_intelligence_any_context(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = DEFAULT_CALENDAR,
    measures: Sequence[str] = PERIOD_MEASURES,
    context: Context = DEPARTMENT_SCORECARD,
    grain: str = "month",
    user: str | None = None,
) -> DataFrame:
    """Return each measure's period and year-to-date values, with their prior-year equivalents.

    The result has one row per period, group and measure, even where there is no data. `grain`
    (month, quarter or year) replaces the context's date groupings. Year-to-date values are
    evaluated over the cumulative date range, so each patient is counted once. A partial period
    is compared with the full prior-year period.
    """
    period = GRAINS[grain].column
    prefixes = ("", *TIME_PREFIXES)
    by = {period: f"{DATES.name}.{period}"}
    by |= {
        name: ref
        for name, ref in context.by.items()
        if Attribute.named(ref).table is not DATES
    }
    columns = [prefix + name for name in measures for prefix in prefixes]
    wide_df = measures_any_context(
        spark, source, calendar, columns, replace(context, by=by), user
    )

    def build_measure_struct(name: str) -> Column:
        values = (
            F.col(prefix + name).cast("double").alias(f"{prefix}value")
            for prefix in prefixes
        )
        return F.struct(F.lit(name).alias("measure"), *values)

    return wide_df.select(*by, F.inline(F.array(*map(build_measure_struct, measures))))


def measures_engagement(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return portal activity and participation by month, region and insurance type."""
    measures = [
        "active_patients",
        "portal_events",
        "avg_session_sec",
        "all_patients",
        "enrolled_patients",
        "participation_rate",
    ]
    by = {
        "year_month": "dim_date.year_month",
        "region": "dim_patients.region",
        "insurance_type": "dim_patients.insurance_type",
    }
    return evaluate(spark, source, measures, Context(by), calendar)


def measures_scores(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return mean engagement score and high-engagement share by department and insurance type."""
    measures = [
        "scored_patients",
        "avg_engagement_score",
        "high_patients",
        "high_share",
    ]
    by = {
        "primary_department_id": "dim_patients.primary_department_id",
        "insurance_type": "dim_patients.insurance_type",
    }
    return evaluate(spark, source, measures, Context(by), calendar)


def measures_operations(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return visit mix and no-shows by quarter, encounter department and provider region."""
    measures = [
        "total_encounters",
        "telehealth_visits",
        "in_person_visits",
        "no_shows",
        "telehealth_adoption",
        "no_show_rate",
    ]
    by = {
        "quarter": "dim_date.quarter",
        "department_id": "dim_departments.department_id",
        "provider_region": "dim_providers.region",
    }
    return evaluate(spark, source, measures, Context(by), calendar)


def measures_satisfaction(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return NPS, NPS category and mean CSAT by quarter and the patient's primary department."""
    nps_measures = ["survey_responses", "promoters", "detractors", "nps"]
    by = {
        "quarter": "dim_date.quarter",
        "primary_department_id": "dim_patients.primary_department_id",
    }
    return evaluate(
        spark, source, [*nps_measures, "avg_csat"], Context(by), calendar
    ).select(
        *by, *nps_measures, nps_category(F.col("nps")).alias("nps_category"), "avg_csat"
    )


def measures_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time touches and engagement rate by channel, target segment and insurance type."""
    measures = ["campaign_touches", "campaign_engaged", "engagement_rate"]
    by = {
        "channel": "dim_campaigns.channel",
        "target_segment": "dim_campaigns.target_segment",
        "insurance_type": "dim_patients.insurance_type",
    }
    return evaluate(spark, source, measures, Context(by))
