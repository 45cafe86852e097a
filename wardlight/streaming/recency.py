"""Streaming patient recency, inactivity and reactivation metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.plans.risk.labels import INACTIVITY_DAYS
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.streaming.runtime import LiveJob, start_live_upsert


def start_patient_recency(
    events: DataFrame,
    output_dir: str,
    as_of: date = DEFAULT_AS_OF,
    every: str | None = None,
) -> LiveJob:
    """Track each patient's first and last activity, reactivations and inactivity as of a date.

    A late event can split an inactivity gap, so the state and the stored table hold each patient's
    set of active dates. The set grows with days rather than events, is aggregated map-side, and is
    unaffected by duplicates. No event signals that a patient has become inactive, so the metrics
    are computed at read time.
    """
    active_days = (
        events.dropna(subset=["patient_id", "event_date"])
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("event_date")).alias("days"))
    )
    job = start_live_upsert(
        active_days, ["patient_id"], output_dir, "patient_active_days", every
    )
    return LiveJob(job.queries, lambda: compute_recency_metrics(job.current(), as_of))


def compute_recency_metrics(active_days: DataFrame, as_of: date) -> DataFrame:
    """Compute recency metrics from sorted `days`. `comebacks` counts gaps of more than 60 days."""
    days, day_count = F.col("days"), F.size("days")
    gaps = F.zip_with(
        F.slice(days, 2, day_count - 1), F.slice(days, 1, day_count - 1), F.datediff
    )
    days_inactive = F.datediff(F.lit(as_of), F.array_max(days))
    return (
        active_days.filter(F.array_min(days) <= as_of)
        .withColumn("days", F.filter(days, lambda day: day <= as_of))
        .select(
            "patient_id",
            F.array_min(days).alias("first_active"),
            F.array_max(days).alias("last_active"),
            day_count.cast("long").alias("active_days"),
            F.size(F.filter(gaps, lambda gap: gap > INACTIVITY_DAYS))
            .cast("long")
            .alias("comebacks"),
            days_inactive.alias("days_since_last_active"),
            (days_inactive >= INACTIVITY_DAYS).alias("is_silent"),
        )
    )
