"""Expose the star schema as temporary views for Spark SQL."""

from pyspark.sql import SparkSession

from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import DATES, SOURCE_TABLES
from wardlight.sources.star import Source, open_star


def register_views(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Register deduplicated temporary views for the eight source tables and `dim_date`."""
    star = open_star(spark, source)
    for table in SOURCE_TABLES:
        star.read_distinct(table).createOrReplaceTempView(table.name)
    calendar.date_dimension(spark).createOrReplaceTempView(DATES.name)
