"""Point-in-time features for each enrolled patient.

Facts after the as-of date are ignored, and facts with a null date count only toward all-time
features. Each fact table is aggregated to one row per patient before it is joined, and all joins
share that partitioning.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bitsets import count_members
from wardlight.functions.metrics import AVG_CSAT, weighted_count
from wardlight.functions.ratios import ratio
from wardlight.operators.quantiles import exact_quantiles
from wardlight.operators.tallies import fact_totals
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.codes import LAB_RESULT_VIEWED, MESSAGE_SENT, NO_SHOW, TELEHEALTH
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, PATIENTS, SCORES, SURVEYS
from wardlight.sources.star import Source, Star, open_star

LONG_WINDOW_DAYS = 180
SHORT_WINDOW_DAYS = 90
FEATURE_COLUMNS = [
    name for name in SCORES.columns if not name.startswith("engagement_")
]

_PATIENT_ATTRIBUTES = (
    "age",
    "region",
    "insurance_type",
    "chronic_condition_flag",
    "primary_department_id",
)


def patient_features(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return portal activity, visit and satisfaction features for patients enrolled by `as_of`."""
    features = materialize(all_features(open_star(spark, source), as_of))
    return impute_csat(features).select(*FEATURE_COLUMNS)


def all_features(star: Star, as_of: date) -> DataFrame:
    """Return activity, visit and satisfaction features without imputing null `avg_csat` values."""
    return with_satisfaction(
        with_visits(activity_features(star, as_of), star, as_of), star, as_of
    )


def recency_features(star: Star, as_of: date) -> DataFrame:
    """Return enrolled patients with their tenure and days since last activity."""
    events = star.fact(EVENTS).filter(F.col("day") <= as_of)
    return _enrolled_patients(
        star, as_of, events.groupBy("patient_id").agg(_last_active())
    )


def score_inputs(star: Star, as_of: date) -> DataFrame:
    """Return enrolled patients with only the features needed for the engagement score."""
    return _with_activity(star, as_of, _score_aggregates(as_of), SHORT_WINDOW_DAYS)


def activity_features(star: Star, as_of: date) -> DataFrame:
    """Return enrolled patients with all features derived from portal events."""
    in_window = _in_lookback_window(as_of, LONG_WINDOW_DAYS)
    seconds = F.col("session_duration_sec")
    total_seconds = F.sum(F.when(in_window, seconds * F.col("weight")))
    aggregates = _score_aggregates(as_of) | {
        "events_180d": weighted_count(in_window & F.col("event_type").isNotNull()),
        "avg_session_sec": ratio(
            total_seconds, weighted_count(in_window & seconds.isNotNull())
        ),
    }
    return _with_activity(star, as_of, aggregates, LONG_WINDOW_DAYS, seconds)


def with_visits(patients: DataFrame, star: Star, as_of: date) -> DataFrame:
    """Add the all-time `telehealth_visits` and `no_shows` counts."""
    metrics = ["telehealth_visits", "no_shows"]
    visit_filter = (F.col("encounter_type") == TELEHEALTH) | (
        F.col("status") == NO_SHOW
    )
    visits = fact_totals(
        star,
        ENCOUNTERS,
        None,
        "patient_id",
        only=metrics,
        where=visit_filter & not_after(as_of),
    )
    return patients.join(visits, "patient_id", "left").fillna(0, metrics)


def with_satisfaction(patients: DataFrame, star: Star, as_of: date) -> DataFrame:
    """Add the all-time `avg_csat`, which is null for patients with no CSAT responses."""
    metrics = ["csat_tenths", "csat_answers"]
    csat_totals = fact_totals(
        star, SURVEYS, None, "patient_id", only=metrics, where=not_after(as_of)
    )
    csat_means = csat_totals.select("patient_id", AVG_CSAT.exact().alias("avg_csat"))
    return patients.join(csat_means, "patient_id", "left")


def impute_csat(materialized_df: DataFrame) -> DataFrame:
    """Impute null `avg_csat` values with the median of the non-null values."""
    median = exact_quantiles(materialized_df, {"avg_csat": 0.5})["avg_csat"]
    return materialized_df.withColumn("avg_csat", F.coalesce("avg_csat", F.lit(median)))


def not_after(as_of: date, column: str = "day") -> Column:
    """Return a predicate that matches dates that are null or on or before `as_of`."""
    return F.col(column).isNull() | (F.col(column) <= as_of)


def _in_lookback_window(as_of: date, days: int) -> Column:
    return F.col("day") >= as_of - timedelta(days)


def _score_aggregates(as_of: date) -> dict[str, Column]:
    event_type = F.col("event_type")
    days_ago = F.datediff(F.lit(as_of), "day")
    return {
        "events_90d": weighted_count(
            _in_lookback_window(as_of, SHORT_WINDOW_DAYS) & event_type.isNotNull()
        ),
        "distinct_active_days_180d": count_members(days_ago, LONG_WINDOW_DAYS + 1),
        # This is an all-time count despite its name, which BI imports depend on.
        "messages_180d": weighted_count(event_type == MESSAGE_SENT),
        "lab_views": weighted_count(event_type == LAB_RESULT_VIEWED),
    }


def _with_activity(
    star: Star,
    as_of: date,
    aggregates: dict[str, Column],
    lookback_days: int,
    *extra_columns: Column
) -> DataFrame:
    """Aggregate portal events per patient and join the result to enrolled patients.

    Duplicates only matter for messages, lab views and events in the last `lookback_days`.
    """
    events = (
        star.fact(EVENTS)
        .filter(not_after(as_of))
        .select("event_id", "patient_id", "day", "event_type", *extra_columns)
    )
    is_message_or_lab = F.col("event_type").isin(MESSAGE_SENT, LAB_RESULT_VIEWED)
    per_patient = (
        star.weighted(
            events,
            counted=is_message_or_lab | _in_lookback_window(as_of, lookback_days),
        )
        .groupBy("patient_id")
        .agg(_last_active(), *(expr.alias(name) for name, expr in aggregates.items()))
    )
    return _enrolled_patients(star, as_of, per_patient).fillna(0, list(aggregates))


def _last_active() -> Column:
    return F.max("day").alias("last_active")


def _enrolled_patients(star: Star, as_of: date, activity: DataFrame) -> DataFrame:
    """Join patients enrolled by `as_of` to their activity.

    For patients with no activity, inactivity is measured from the signup date.
    """
    signup_col = "portal_signup_date"
    durations = {
        "tenure_days": F.datediff(F.lit(as_of), signup_col),
        "days_since_last_active": F.datediff(
            F.lit(as_of), F.coalesce("last_active", signup_col)
        ),
    }
    return (
        star.read(PATIENTS)
        .filter(F.col("portal_enrolled") & not_after(as_of, signup_col))
        .select("patient_id", *_PATIENT_ATTRIBUTES, signup_col)
        .join(activity, "patient_id", "left")
        .withColumns(durations)
        .drop(signup_col, "last_active")
    )
