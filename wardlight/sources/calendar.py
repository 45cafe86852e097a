"""The reporting calendar: the date range covered by monthly KPIs."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.periods import date_attributes, month_number


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `start` to `end`. The first and last month may be partial.

    DataFrames built from a calendar have a known, bounded size, so they are safe to broadcast
    and to use with an unpartitioned window.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before its start {self.start}"
            )

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def month_count(self) -> int:
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )

    def last_months(self, count: int) -> Self:
        """Return the calendar restricted to its last `count` months."""
        year, month = divmod(12 * self.end.year + self.end.month - count, 12)
        return replace(self, start=max(self.start, date(year, month + 1, 1)))

    def month_index(self, date_col: Column | str) -> Column:
        """Return the zero-based index of the date's month in `month_starts`."""
        return month_number(date_col) - month_number(F.lit(self.start))

    def holds(self, date_col: str) -> Column:
        """Return whether the date is within the calendar range, or null for a null date."""
        return F.col(date_col).between(self.start, self.end)

    def month_starts(self) -> Column:
        """Return an array of the first day of each month."""
        return F.sequence(
            F.lit(self.first_month), F.lit(self.end), F.expr("INTERVAL 1 MONTH")
        )

    def month_end(self, date_col: Column | str) -> Column:
        """Return the last day of the date's month, capped at the calendar's end."""
        return F.least(F.last_day(date_col), F.lit(self.end))

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with the column `month_start`."""
        return _one_row(spark).select(
            F.explode(self.month_starts()).alias("month_start")
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with the column `day`."""
        dates = F.sequence(F.lit(self.start), F.lit(self.end))
        return _one_row(spark).select(F.explode(dates).alias("day"))

    def date_dimension(self, spark: SparkSession) -> DataFrame:
        """Return one row per day with its year, month, quarter and weekday, using English names."""
        return self.days(spark).withColumns(date_attributes(F.col("day"))).drop("day")


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


DEFAULT_CALENDAR = Calendar(date(2024, 1, 1), date(2026, 8, 8))
DEFAULT_AS_OF = DEFAULT_CALENDAR.end
