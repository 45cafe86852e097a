"""Backfill of the tier distribution for all past month ends at once.

Scoring each date separately would scan the events once per month. Instead, a patient's activity
produces a positive delta in the month it occurred and a negative delta in the month it expires
from a trailing window. Running totals of these deltas give the features at each month end.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.bands import TIERS
from wardlight.functions.bitsets import count_members
from wardlight.functions.metrics import weighted_count
from wardlight.functions.periods import month_start
from wardlight.functions.ratios import ratio
from wardlight.operators.copies import required_task_count
from wardlight.operators.tallies import union_by_name, totals
from wardlight.plans.scoring.features import (
    LONG_WINDOW_DAYS,
    SHORT_WINDOW_DAYS,
    not_after,
)
from wardlight.plans.scoring.score import apply_scales, scale_aggregates
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.codes import LAB_RESULT_VIEWED, MESSAGE_SENT
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import EVENTS, PATIENTS
from wardlight.sources.star import Source, Star, open_star

_WINDOW_DAYS = {
    "events_90d": SHORT_WINDOW_DAYS,
    "distinct_active_days_180d": LONG_WINDOW_DAYS,
}
_RUNNING_FEATURES = (*_WINDOW_DAYS, "messages_180d", "lab_views")


def tier_history_backfill(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the point-in-time patient count and mean score per tier at each month end.

    The population, windows, frequency cap and scaling bounds are computed separately per date.
    """
    star = open_star(spark, source)
    features = materialize(_month_end_features(star.unfiltered(), calendar))
    scaling_stats = features.groupBy("as_of_date").agg(*scale_aggregates())
    scored_df = apply_scales(
        features.join(F.broadcast(scaling_stats), "as_of_date"), F.col
    )

    group_keys = ["as_of_date", "engagement_tier"]
    tiered_df = star.restrict(
        scored_df.dropna(subset=["days_since_last_active"])
    ).select(
        *group_keys,
        F.lit(1).alias("patients"),
        F.rint(F.col("engagement_score") * 10).cast("long").alias("score_tenths"),
    )
    month_tier_spine = calendar.months(spark).select(
        calendar.month_end("month_start").alias("as_of_date"),
        F.explode(F.lit(list(TIERS))).alias("engagement_tier"),
    )
    return totals(month_tier_spine, tiered_df, by=group_keys).select(
        *group_keys,
        "patients",
        ratio("score_tenths", F.col("patients") * 10).alias("avg_score"),
    )


def _month_end_features(star: Star, calendar: Calendar) -> DataFrame:
    """Compute the score inputs for each patient at every month end since signup."""
    running_window = (
        Window.partitionBy("patient_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of = calendar.month_end("month_start")
    last_active = F.coalesce(F.max("last_active").over(running_window), "signup")
    return (
        _monthly_changes(star, calendar)
        .select(
            "patient_id",
            "enrolled",
            as_of.alias("as_of_date"),
            F.datediff(as_of, last_active).alias("days_since_last_active"),
            *(
                F.zeroifnull(F.sum(name).over(running_window)).alias(name)
                for name in _RUNNING_FEATURES
            ),
        )
        .filter("enrolled")
        .drop("enrolled")
    )


def _monthly_changes(star: Star, calendar: Calendar) -> DataFrame:
    """Compute each running feature's net delta and the `enrolled` flag per patient and month.

    Each patient has at most a few rows per month, which are shuffled before being exploded into
    deltas. A single row expands to every month since signup, so the partition count is based on
    the expected number of deltas. The shuffle size that Spark would otherwise use is a poor
    estimate of the memory each task needs.
    """
    population = (
        star.read(PATIENTS)
        .withColumnsRenamed(
            {"portal_enrolled": "enrolled", "portal_signup_date": "signup"}
        )
        .filter(F.col("enrolled") & not_after(calendar.end, "signup"))
        .select("patient_id", "enrolled", "signup")
    )
    min_partitions = int(star.spark.conf.get("spark.sql.shuffle.partitions"))
    deltas_per_patient = calendar.month_count * (1 + len(_WINDOW_DAYS))
    num_partitions = max(
        required_task_count(population.count() * deltas_per_patient), min_partitions
    )
    enrolled_months = F.sequence(
        _effective_month("signup", calendar),
        F.lit(calendar.end),
        F.expr("INTERVAL 1 MONTH"),
    )
    increments = {name: F.col(name) for name in _RUNNING_FEATURES}
    deltas = F.array(
        _change_entry(
            F.coalesce("enrolled_in", _effective_month("last_active", calendar)),
            increments,
        ),
        *(
            _change_entry(
                F.col(f"{name}_ends"), {name: -increments[name]}, active=False
            )
            for name in _WINDOW_DAYS
        ),
    )
    return (
        union_by_name([population, _activity_by_expiry(star, calendar)])
        .repartition(num_partitions, "patient_id")
        .withColumn(
            "enrolled_in", F.explode_outer(F.when(F.col("enrolled"), enrolled_months))
        )
        .select("patient_id", "enrolled", "signup", F.inline(deltas))
        .filter(F.col("month_start") <= calendar.end)
        .groupBy("patient_id", "month_start")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("enrolled", "signup", "last_active")
            ),
            *(F.sum(name).alias(name) for name in _RUNNING_FEATURES),
        )
    )


def _activity_by_expiry(star: Star, calendar: Calendar) -> DataFrame:
    """Aggregate activity by patient, event month and the month it expires from each window.

    Events with a null date count only toward the all-time features.
    """
    day = F.col("day")
    event_type = F.col("event_type")
    expiry_dates = {
        name: F.date_add(day, days + 1) for name, days in _WINDOW_DAYS.items()
    }
    expiry_months = (
        F.when(expiry <= calendar.end, _effective_month(expiry, calendar)).alias(
            f"{name}_ends"
        )
        for name, expiry in expiry_dates.items()
    )
    events = star.fact(EVENTS).filter(
        F.col("patient_id").isNotNull() & not_after(calendar.end)
    )
    return (
        star.weighted(events.select("event_id", "patient_id", day, event_type))
        .groupBy("patient_id", month_start(day).alias("month"), *expiry_months)
        .agg(
            F.max(day).alias("last_active"),
            weighted_count(day.isNotNull() & event_type.isNotNull()).alias(
                "events_90d"
            ),
            count_members(F.dayofmonth(day) - 1, 31).alias("distinct_active_days_180d"),
            weighted_count(event_type == MESSAGE_SENT).alias("messages_180d"),
            weighted_count(event_type == LAB_RESULT_VIEWED).alias("lab_views"),
        )
    )


def _change_entry(
    month: Column, deltas: dict[str, Column], active: bool = True
) -> Column:
    return F.struct(
        month.alias("month_start"),
        F.when(F.lit(active), F.col("last_active")).alias("last_active"),
        *(
            deltas.get(name, F.lit(0)).cast("long").alias(name)
            for name in _RUNNING_FEATURES
        ),
    )


def _effective_month(day: Column | str, calendar: Calendar) -> Column:
    """Return the month of `day`, or the calendar's first month if `day` is earlier or null."""
    return F.greatest(month_start(day), F.lit(calendar.first_month))
