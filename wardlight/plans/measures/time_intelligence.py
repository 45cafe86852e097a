"""Time intelligence measures: growth, rolling windows, year to date and drill-down.

Distinct patient counts are not additive across months. These plans use patient-month aggregates
to count each patient only in their first active month of a period, so the counts can be summed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions import metrics
from wardlight.functions.periods import (
    enclosing_periods,
    month_number,
    month_start,
    trailing_months_start,
    year_month,
)
from wardlight.functions.ratios import growth, ratio
from wardlight.operators.tallies import (
    active_months,
    distinct_months,
    fact_totals,
    patient_months,
    totals,
)
from wardlight.plans.kpis.departments import by_primary_department
from wardlight.plans.measures.library import ROLLING_MONTHS
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, PATIENTS, RESPONSES, SURVEYS
from wardlight.sources.star import Source, open_star


def mau_growth_by_department(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each department's MAU growth over the prior calendar month and the previous row.

    After a month with no activity, month-over-month growth is null, while previous-row growth
    compares with the last active month.
    """
    star = open_star(spark, source)
    window = Window.partitionBy("department_id").orderBy("month_start")
    previous_row_users = F.lag("active_patients").over(window)
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    prior_month_users = F.when(is_consecutive, previous_row_users)
    return by_primary_department(star, active_months(star, calendar)).select(
        F.col("department_id").alias("primary_department_id"),
        year_month(),
        F.col("active_patients").alias("active_users"),
        prior_month_users.alias("prior_month_users"),
        growth("active_patients", prior_month_users).alias("mom_growth"),
        previous_row_users.alias("previous_row_users"),
        growth("active_patients", previous_row_users).alias("previous_row_growth"),
    )


def same_period_last_year(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare monthly activity year over year by region. Missing prior-year values are null."""
    star = open_star(spark, source)
    regions = star.read(PATIENTS).select("patient_id", "region")
    activity = patient_months(star, calendar, only=["portal_events"])
    regional_activity = activity.join(regions, "patient_id", "left").drop("patient_id")
    prior_year_window = (
        Window.partitionBy("region")
        .orderBy(month_number("month_start"))
        .rangeBetween(-12, -12)
    )
    prior_year_patients = F.max("active_patients").over(prior_year_window)
    prior_year_events = F.max("portal_events").over(prior_year_window)
    return totals(regional_activity, by=["region", "month_start"]).select(
        "region",
        year_month(),
        "active_patients",
        "portal_events",
        prior_year_patients.alias("active_patients_last_year"),
        prior_year_events.alias("portal_events_last_year"),
        growth("active_patients", prior_year_patients).alias("active_growth"),
        growth("portal_events", prior_year_events).alias("events_growth"),
    )


def year_to_date_measures(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return year-to-date activity, operations, satisfaction and campaign KPIs for each month."""
    star = open_star(spark, source)
    users = _with_first_active_counts(active_months(star, calendar))
    events = fact_totals(star, EVENTS, calendar, "month_start", only=["portal_events"])
    other_facts = [
        fact_totals(star, fact, calendar, "month_start")
        for fact in (ENCOUNTERS, SURVEYS, RESPONSES)
    ]
    monthly = totals(
        calendar.months(spark), users, events, *other_facts, by=["month_start"]
    )
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    ytd_cols = {
        name: F.sum(name).over(ytd_window)
        for name in monthly.drop("month_start").columns
    }
    return monthly.withColumns(ytd_cols).select(
        year_month(),
        F.col("new_this_year").alias("ytd_active_patients"),
        F.col("portal_events").alias("ytd_events"),
        metrics.TELEHEALTH_ADOPTION.exact().alias("ytd_telehealth_adoption"),
        metrics.NO_SHOW_RATE.exact().alias("ytd_no_show_rate"),
        metrics.NPS.exact().alias("ytd_nps"),
        metrics.CAMPAIGN_RATE.exact().alias("ytd_campaign_rate"),
    )


def date_hierarchy_rollup(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up portal and visit KPIs by month, quarter and year, with a calendar-wide total."""
    star = open_star(spark, source)
    monthly = totals(
        calendar.months(spark),
        _with_first_active_counts(active_months(star, calendar)),
        fact_totals(star, EVENTS, calendar, "month_start"),
        fact_totals(star, ENCOUNTERS, calendar, "month_start"),
        by=["month_start"],
    )
    exploded_df = monthly.select("*", F.inline(enclosing_periods("month_start")))
    grain = F.col("grain")
    distinct_patients = (
        F.when(grain == "total", F.col("new_ever"))
        .when(grain == "year", F.col("new_this_year"))
        .when(grain == "quarter", F.col("new_this_quarter"))
        .otherwise(F.col("active_patients"))
    )
    return totals(exploded_df.drop("month_start"), by=["grain", "period"]).select(
        "grain",
        "period",
        distinct_patients.alias("active_patients"),
        "portal_events",
        metrics.AVG_SESSION.exact().alias("avg_session_sec"),
        F.col("total_encounters").alias("encounters"),
        metrics.TELEHEALTH_ADOPTION.exact().alias("telehealth_adoption"),
        metrics.NO_SHOW_RATE.exact().alias("no_show_rate"),
    )


def rolling_three_month_activity(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return rolling three-month mean DAU, mean MAU and distinct patients at each month end.

    Days and months with no activity are excluded from the means rather than counted as zero.
    """
    events = open_star(spark, source).fact(EVENTS, calendar)
    patient_days = events.select("patient_id", "day").dropna().distinct()
    last_day = calendar.month_end("month_start")
    date_range = F.sequence(trailing_months_start(last_day, ROLLING_MONTHS), last_day)
    window_days = F.broadcast(
        calendar.months(spark).withColumn("day", F.explode(date_range))
    )

    daily = (
        patient_days.groupBy("day")
        .agg(F.count("*").alias("patient_days"))
        .join(window_days, "day")
        .select("month_start", "patient_days", F.lit(1).alias("active_days"))
    )

    def flag_patients(output_col: str, df: DataFrame) -> DataFrame:
        return distinct_months(df, calendar).select(
            "month_start", F.lit(1).alias(output_col)
        )

    monthly = totals(
        calendar.months(spark),
        daily,
        flag_patients("window_patients", patient_days.join(window_days, "day")),
        flag_patients(
            "month_patients", patient_days.withColumn("month_start", month_start("day"))
        ),
        by=["month_start"],
    )
    rolling_window = Window.orderBy("month_start").rowsBetween(1 - ROLLING_MONTHS, 0)
    return monthly.select(
        year_month(),
        "active_days",
        ratio("patient_days", "active_days").alias("avg_daily_active"),
        "window_patients",
        F.avg(F.nullifzero("month_patients"))
        .over(rolling_window)
        .alias("avg_monthly_active"),
    )


def _with_first_active_counts(patient_month_df: DataFrame) -> DataFrame:
    """Replace `patient_id` with counts of patients in their first active month of each period."""
    prev_month = F.lag("month_start").over(
        Window.partitionBy("patient_id").orderBy("month_start")
    )

    def count_unless(already_counted: Column) -> Column:
        return F.when(already_counted, 0).otherwise(F.col("active_patients"))

    first_active_counts = {
        "new_ever": count_unless(prev_month.isNotNull()),
        "new_this_year": count_unless(prev_month >= F.trunc("month_start", "year")),
        "new_this_quarter": count_unless(
            prev_month >= F.trunc("month_start", "quarter")
        ),
    }
    return patient_month_df.withColumns(first_active_counts).drop("patient_id")
