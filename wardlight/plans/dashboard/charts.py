"""Datasets for the dashboard's line charts, bar charts and heatmaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.bands import lift_direction
from wardlight.functions.periods import year_month
from wardlight.functions.ratios import rounded_ratio
from wardlight.operators.tallies import active_months, union_by_name, totals
from wardlight.plans.campaigns import campaign_effectiveness
from wardlight.plans.kpis import (
    cohort_retention,
    department_engagement,
    nps_csat_trends,
)
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import DEPARTMENTS
from wardlight.sources.star import Source, open_star

HEATMAP_COHORTS = 10
HEATMAP_LAST_MONTH = 9
MAX_HEAT_STEP = 6


def dashboard_trend_series(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return numbered, labelled data points for the active-user, NPS and CSAT series."""
    star = open_star(spark, source)
    activity = active_months(star, calendar).drop("patient_id")
    active_users = totals(calendar.months(spark), activity, by=["month_start"]).select(
        year_month(), F.col("active_patients").alias("active_users")
    )
    return trend_series(active_users, nps_csat_trends(spark, star, calendar))


def dashboard_department_chart(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank departments by portal event count in the latest month with events.

    Earlier months are read only if the calendar's last month has no events.
    """
    engagement = materialize(
        department_engagement(spark, source, calendar.last_months(1))
    )
    if engagement.isEmpty():
        engagement = department_engagement(spark, source, calendar)
    return department_chart(engagement)


def dashboard_department_heatmap(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return events per active patient and the colour step for every department and month.

    Normalising by active patients makes departments of different sizes comparable. The highest
    rate gets the maximum colour step, and cells without activity have no colour.
    """
    star = open_star(spark, source)
    department_months = (
        star.read(DEPARTMENTS)
        .select(
            "department_name", F.explode(calendar.month_starts()).alias("month_start")
        )
        .select("department_name", year_month())
    )
    activity = department_engagement(spark, star, calendar).select(
        *department_months.columns, "total_events", "active_patients"
    )
    scaled_rate = F.rint(F.col("events_per_patient") * 100)
    return (
        totals(department_months, activity, by=department_months.columns)
        .withColumn(
            "events_per_patient", rounded_ratio("total_events", "active_patients", 2)
        )
        .select(
            "*", _heat_step(scaled_rate, F.max(scaled_rate).over(Window.partitionBy()))
        )
        .orderBy(*department_months.columns)
    )


def dashboard_cohort_heatmap(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return retention and colour steps for the first ten months of the ten latest cohorts."""
    return cohort_heatmap(cohort_retention(spark, source, calendar))


def dashboard_campaign_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Rank campaigns by lift, adding its direction (bar colour) and running total (waterfall)."""
    return campaign_chart(campaign_effectiveness(spark, source))


def trend_series(summary: DataFrame, satisfaction: DataFrame) -> DataFrame:
    """Build the trend series from monthly `active_users` and the satisfaction report."""
    active_users = summary.select(
        "year_month", F.col("active_users").cast("double").alias("mau")
    )
    scores = satisfaction.withColumnsRenamed({"nps_score": "nps", "avg_csat": "csat"})
    points = union_by_name(
        [
            active_users.unpivot("year_month", ["mau"], "series", "value"),
            scores.unpivot("year_month", ["nps", "csat"], "series", "value"),
        ]
    )
    return points.select(
        "series",
        F.row_number()
        .over(Window.partitionBy("series").orderBy("year_month"))
        .alias("point_no"),
        "year_month",
        F.date_format(F.to_date("year_month"), "MMM ''yy").alias("month_label"),
        "value",
    )


def department_chart(engagement: DataFrame) -> DataFrame:
    """Build the bar chart data from the latest month of the department engagement report."""
    rank_window = Window.orderBy(F.desc("total_events"), "department_name")
    return (
        engagement.withColumn(
            "age", F.rank().over(Window.orderBy(F.desc("year_month")))
        )
        .filter(F.col("age") == 1)
        .select(
            F.row_number().over(rank_window).alias("position"),
            "year_month",
            "department_name",
            "total_events",
        )
    )


def cohort_heatmap(retention: DataFrame) -> DataFrame:
    """Build a dense grid from the retention report, giving every cohort the same month offsets."""
    month_offset = F.col("months_since_signup")
    all_offsets = F.collect_set(
        F.when(month_offset <= HEATMAP_LAST_MONTH, month_offset)
    ).over(Window.partitionBy())
    latest_cohorts = (
        retention.withColumn("months", F.sort_array(all_offsets))
        .groupBy("cohort_month", "months")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(month_offset, "retention_pct"))
            ).alias("cells")
        )
        .orderBy(F.desc("cohort_month"))
        .limit(HEATMAP_COHORTS)
    )
    retention_pct = F.try_element_at("cells", month_offset)
    heat_step = _heat_step(F.rint(retention_pct * 10), F.lit(1000))
    return (
        latest_cohorts.withColumn("months_since_signup", F.explode("months"))
        .select(
            "cohort_month",
            month_offset,
            retention_pct.alias("retention_pct"),
            heat_step,
        )
        .orderBy("cohort_month", month_offset)
    )


def campaign_chart(effectiveness: DataFrame) -> DataFrame:
    """Build the bar and waterfall chart data from the campaign effectiveness report."""
    lift = F.col("avg_engagement_lift")
    lift_window = Window.orderBy(lift.desc(), "campaign_id")
    return effectiveness.select(
        F.row_number().over(lift_window).alias("position"),
        "campaign_id",
        "campaign_name",
        lift,
        "campaign_engagement_rate_pct",
        lift_direction(lift).alias("lift_direction"),
        (F.sum(F.rint(lift * 100)).over(lift_window) / 100).alias("running_lift"),
    )


def _heat_step(value: Column, max_value: Column) -> Column:
    """Map an integer between 0 and `max_value` to the nearest colour step."""
    return (
        rounded_ratio(value * MAX_HEAT_STEP, max_value, 0)
        .cast("int")
        .alias("heat_step")
    )
