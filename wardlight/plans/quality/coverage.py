"""Calendar coverage checks for fact tables: missing days and null or out-of-range dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.periods import date_attributes
from wardlight.operators.tallies import fact_totals, union_by_name, totals
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import (
    DATES,
    ENCOUNTERS,
    EVENTS,
    FACTS,
    RESPONSES,
    SURVEYS,
)
from wardlight.sources.star import Source, open_star

_ROW_COUNTS = {
    EVENTS: "portal_events",
    ENCOUNTERS: "total_encounters",
    SURVEYS: "survey_responses",
    RESPONSES: "campaign_touches",
}


def calendar_daily_coverage(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date dimension with daily distinct row counts per fact. Feed gaps show as 0."""
    star = open_star(spark, source)
    daily_counts = [
        fact_totals(star, fact, calendar, "day", only=[count_col])
        for fact, count_col in _ROW_COUNTS.items()
    ]
    return (
        totals(calendar.days(spark), *daily_counts, by=["day"])
        .withColumns(date_attributes(F.col("day")))
        .select(*DATES.columns, *_ROW_COUNTS.values())
        .withColumnsRenamed(
            {"total_encounters": "encounters", "survey_responses": "surveys"}
        )
    )


def dq_off_calendar(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count each fact's raw rows excluded from monthly KPIs due to null or out-of-range dates."""
    star = open_star(spark, source)
    day = F.col("day")
    return union_by_name(
        star.fact(fact).agg(
            F.lit(fact.name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.count_if(calendar.holds("day")).alias("in_calendar"),
            F.count_if(day < calendar.start).alias("before_calendar"),
            F.count_if(day > calendar.end).alias("after_calendar"),
            F.count_if(day.isNull()).alias("undated"),
            F.min(day).alias("min_date"),
            F.max(day).alias("max_date"),
        )
        for fact in FACTS
    )
