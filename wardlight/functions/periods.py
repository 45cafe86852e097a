"""Date parts and period labels.

Plans group by the `month_start` date and format it as a string only after aggregating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, so differences ignore the day of the month."""
    return F.year(date) * 12 + F.month(date)


def year_month(date: Column | str = "month_start") -> Column:
    """Return a month label such as 2024-01, aliased as `year_month`."""
    return F.date_format(date, "yyyy-MM").alias("year_month")


def year_quarter(date: Column | str) -> Column:
    """Return a quarter label such as 2024-Q1."""
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def is_weekend(date: Column | str) -> Column:
    return F.weekday(date) >= _SATURDAY


def month_attributes(date: Column) -> dict[str, Column]:
    """Return the month-level subset of `date_attributes`."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "year_month": year_month(date),
        "quarter": year_quarter(date),
    }


def date_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension's columns as expressions, so fact tables can avoid the join."""
    return {
        "date_key": date,
        **month_attributes(date),
        "day_of_week": F.date_format(date, "EEEE"),
        "is_weekend": is_weekend(date),
    }


def enclosing_periods(date: Column | str) -> Column:
    """Return an array of the (`grain`, `period`) structs covering `date`, from total to month."""
    periods = {
        "total": F.lit("all"),
        "year": F.year(date).cast("string"),
        "quarter": year_quarter(date),
        "month": year_month(date),
    }
    period_structs = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return F.array(*period_structs)


def trailing_months_start(end_date: Column, months: int) -> Column:
    """Return the start date of the trailing window of `months` months ending on `end_date`.

    The window covers whole calendar months if `end_date` is a month end.
    """
    shifted_date = F.add_months(end_date, -months)
    is_month_end = end_date == F.last_day(end_date)
    return F.date_add(
        F.when(is_month_end, F.last_day(shifted_date)).otherwise(shifted_date), 1
    )
