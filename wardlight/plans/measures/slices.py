"""KPIs sliced by the dashboard filter dimensions: patient attributes, tier, device and action."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions import metrics
from wardlight.functions.periods import year_month
from wardlight.functions.ratios import ratio
from wardlight.operators.tallies import (
    active_months,
    fact_totals,
    patient_months,
    union_by_name,
    totals,
)
from wardlight.plans.kpis.activity import panel_arrivals, sum_to_date
from wardlight.plans.kpis.departments import by_primary_department
from wardlight.plans.measures.context import Context
from wardlight.plans.measures.evaluation import evaluate
from wardlight.plans.scoring.score import all_tiers, scored_patients
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import DEPARTMENTS, EVENTS, FACTS, PATIENTS
from wardlight.sources.star import Source, open_star

GLOBAL_FILTERS = ("region", "primary_department_id", "insurance_type")


def global_filter_cube(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return known patients' monthly activity for every combination of the three global filters.

    `open_filters` is a bitmask of the unfiltered dimensions (region = 4, department = 2,
    insurance = 1) that distinguishes subtotals from nulls in the data. Each patient belongs to
    exactly one group, so distinct patient counts are additive and the cube can be built from
    pre-aggregated rows instead of raw events.
    """
    star = open_star(spark, source)
    patients = star.read(PATIENTS).select("patient_id", *GLOBAL_FILTERS)
    activity = (
        patient_months(star, calendar).join(patients, "patient_id").drop("patient_id")
    )
    group_cols = ["month_start", *GLOBAL_FILTERS]
    aggregated = totals(activity, by=group_cols)
    sum_exprs = [
        F.sum(name).alias(name) for name in aggregated.columns if name not in group_cols
    ]
    return (
        aggregated.cube(*group_cols)
        .agg(F.grouping_id().cast("int").alias("open_filters"), *sum_exprs)
        .dropna(subset=["month_start"])
        .select(
            year_month(),
            "open_filters",
            *GLOBAL_FILTERS,
            "active_patients",
            "portal_events",
            metrics.AVG_SESSION.exact().alias("avg_session_sec"),
        )
    )


def participation_fixed_panel(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each department's monthly active patients as a share of the hospital-wide panel.

    All departments use the same denominator, so the shares are additive across departments. The
    panel covers full months, including patients who start after `calendar.end` in the final month.
    """
    star = open_star(spark, source)
    arrivals = panel_arrivals(star, calendar, until=F.last_day(F.lit(calendar.end)))
    panel_per_month = totals(
        calendar.months(spark), arrivals, by=["month_start"]
    ).select("month_start", sum_to_date("arrivals").alias("panel_size"))
    active_counts = by_primary_department(star, active_months(star, calendar))
    return (
        star.read(DEPARTMENTS)
        .select(
            "department_id", F.explode(calendar.month_starts()).alias("month_start")
        )
        .join(active_counts, ["month_start", "department_id"], "left")
        .fillna(0, ["active_patients"])
        .join(F.broadcast(panel_per_month), "month_start")
        .select(
            "department_id",
            year_month(),
            "active_patients",
            "panel_size",
            ratio("active_patients", "panel_size").alias("participation_rate"),
        )
    )


def kpis_by_engagement_tier(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return activity, no-show, satisfaction and campaign response KPIs by engagement tier.

    Tiers are assigned as of the calendar's end date; facts are aggregated over the whole calendar.
    """
    star = open_star(spark, source)
    tiers = (
        scored_patients(star, calendar.end)
        .select("patient_id", "engagement_tier")
        .dropna()
    )
    patient_counts = tiers.select("engagement_tier", F.lit(1).alias("patients"))
    events = fact_totals(star, EVENTS, calendar, "patient_id", only=["portal_events"])
    other_facts = (
        fact_totals(star, fact, calendar, "patient_id")
        for fact in FACTS
        if fact != EVENTS
    )
    tier_facts = (
        union_by_name([events, *other_facts])
        .join(tiers, "patient_id")
        .drop("patient_id")
    )
    return totals(
        all_tiers(spark), patient_counts, tier_facts, by=["engagement_tier"]
    ).select(
        "engagement_tier",
        "patients",
        "portal_events",
        F.col("total_encounters").alias("encounters"),
        F.col("survey_responses").alias("surveys"),
        "campaign_touches",
        metrics.NO_SHOW_RATE.exact().alias("no_show_rate"),
        metrics.NPS.exact().alias("nps"),
        metrics.CAMPAIGN_RATE.exact().alias("campaign_rate"),
    )


def usage_by_device_and_action(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return usage by device, event type and weekend flag, with its share of the device total."""
    by = {
        "device_type": "fact_portal_engagement.device_type",
        "event_type": "fact_portal_engagement.event_type",
        "is_weekend": "dim_date.is_weekend",
    }
    measures = ["portal_events", "active_patients", "avg_session_sec"]
    device_total = F.sum("portal_events").over(Window.partitionBy("device_type"))
    usage = evaluate(spark, source, measures, Context(by), calendar)
    return usage.withColumn("device_share", ratio("portal_events", device_total))
