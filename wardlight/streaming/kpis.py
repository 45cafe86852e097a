"""Streaming jobs that compute exact executive summary and department operations KPIs.

To accept arbitrarily late rows without double-counting duplicates, these jobs set no watermark.
Every ID is retained in a disk-backed state store partitioned by ID.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.metrics import additive_measure_columns
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.tallies import totals
from wardlight.plans.kpis.operations import operations_view
from wardlight.plans.kpis.summary import summary_view
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, FACTS, Table
from wardlight.streaming.feeds import with_date_columns, union_and_deduplicate
from wardlight.streaming.runtime import LiveJob, start_live_upsert


def start_executive_summary(
    feeds: Mapping[str, DataFrame],
    output_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    every: str | None = None,
) -> LiveJob:
    """Start a job that updates the executive summary from the four fact feeds, keyed by table name.

    Streaming aggregations do not support exact distinct counts, so active patients are counted by
    deduplicating to one row per patient and month, then summing.
    """

    def select_measures(key_col: str, fact: Table, *measures: Column) -> DataFrame:
        fact_rows = with_date_columns(feeds[fact.name], fact, calendar).dropna(
            subset=[key_col]
        )
        return fact_rows.select(F.col(key_col).alias("id"), "month_start", *measures)

    fact_streams = [
        select_measures(fact.key, fact, *additive_measure_columns(fact))
        for fact in FACTS
    ]
    patient_activity = select_measures(
        "patient_id", EVENTS, F.lit(1).alias("active_patients")
    )
    monthly_totals = totals(
        union_and_deduplicate(*fact_streams, patient_activity, per="month_start"),
        by=["month_start"],
    )
    zero_measures = {
        name: F.lit(0).cast("long")
        for name in monthly_totals.drop("month_start").columns
    }
    initial_summary = summary_view(
        calendar.months(monthly_totals.sparkSession).withColumns(zero_measures)
    )
    return start_live_upsert(
        summary_view(monthly_totals),
        ["year_month"],
        output_dir,
        "executive_summary",
        every,
        initial_summary,
    )


def start_department_operations(
    encounters: DataFrame,
    departments: DataFrame,
    output_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    every: str | None = None,
) -> LiveJob:
    """Start a job that updates each department's monthly no-show rate and telehealth adoption."""
    encounter_measures = with_date_columns(encounters, ENCOUNTERS, calendar).select(
        F.col("encounter_id").alias("id"),
        "month_start",
        "department_id",
        *additive_measure_columns(ENCOUNTERS)
    )
    department_names = broadcast_if_small(
        departments.select("department_id", "department_name")
    )
    enriched_df = (
        union_and_deduplicate(encounter_measures)
        .join(department_names, "department_id")
        .drop("department_id")
    )
    operations_df = operations_view(
        totals(enriched_df, by=["month_start", "department_name"])
    )
    key_cols = ["year_month", "department_name"]
    return start_live_upsert(
        operations_df, key_cols, output_dir, "department_operations", every
    )
