"""Reconciliation of the department reports against the executive summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.periods import year_month
from wardlight.operators.tallies import patient_months, totals
from wardlight.plans.kpis.departments import by_department_name, by_primary_department
from wardlight.plans.kpis.operations import department_visits
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import DEPARTMENTS, PATIENTS
from wardlight.sources.star import Source, open_star

_RECONCILED_METRICS = {
    "events": "portal_events",
    "users": "active_patients",
    "telehealth": "telehealth_visits",
}
_SIDES = ("summary", "department", "unattributed")


def kpi_reconciliation(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check that monthly event, user and telehealth totals equal department plus unattributed.

    Department totals use the same joins as the department reports. Unattributed totals are computed
    independently with anti-joins, so a join that drops or duplicates rows causes a mismatch.
    """
    star = open_star(spark, source)
    activity = materialize(patient_months(star, calendar, only=["portal_events"]))
    visits = materialize(department_visits(star, calendar))
    departments = star.read(DEPARTMENTS)
    matched_df = star.read(PATIENTS).join(
        departments,
        F.col("primary_department_id") == F.col("department_id"),
        "left_semi",
    )
    monthly = totals(
        calendar.months(spark),
        _select_side_metrics("summary", activity),
        _select_side_metrics(
            "department",
            by_department_name(star, by_primary_department(star, activity)),
        ),
        _select_side_metrics(
            "unattributed", activity.join(matched_df, "patient_id", "left_anti")
        ),
        _select_side_metrics("summary", visits),
        _select_side_metrics("department", by_department_name(star, visits)),
        _select_side_metrics(
            "unattributed", visits.join(departments, "department_id", "left_anti")
        ),
        by=["month_start"],
    )
    columns = [f"{side}_{metric}" for metric in _RECONCILED_METRICS for side in _SIDES]
    is_balanced = (
        _is_reconciled("events")
        & _is_reconciled("users")
        & _is_reconciled("telehealth")
    )
    return monthly.select(year_month(), *columns, is_balanced.alias("balanced"))


def _select_side_metrics(side: str, df: DataFrame) -> DataFrame:
    metric_cols = [
        F.col(source_col).alias(f"{side}_{metric}")
        for metric, source_col in _RECONCILED_METRICS.items()
        if source_col in df.columns
    ]
    return df.select("month_start", *metric_cols)


def _is_reconciled(metric: str) -> Column:
    summary, department, unattributed = (F.col(f"{side}_{metric}") for side in _SIDES)
    return summary == department + unattributed
