"""Publish all reports for a given set of dashboard-wide filters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs.extracts import KPI_LIBRARY, Extract
from wardlight.operators.figures import figures
from wardlight.operators.tallies import union_by_name
from wardlight.operators.together import run_concurrently
from wardlight.plans.dashboard import dashboard_tiles
from wardlight.plans.kpis import Filtered, PatientFilter, provider_drilldown
from wardlight.plans.scoring import tier_distribution
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize, output_folder, store
from wardlight.sources.star import Source

FILTERED_REPORTS = (
    *KPI_LIBRARY,
    Extract(
        "provider_drilldown",
        provider_drilldown,
        key=("year_month", "department_id", "provider_id"),
    ),
    Extract("dashboard_tiles", dashboard_tiles, key=("position",)),
    Extract(
        "tier_distribution",
        lambda spark, source, calendar: tier_distribution(spark, source, calendar.end),
        key=("engagement_tier",),
    ),
)
# Default patient filter for the published reports.
PUBLISHED_SLICE = PatientFilter(
    regions=("Coastal", "Lakeside"),
    departments=("DEP-10", "DEP-11", "DEP-13"),
    insurance_types=("Commercial", "Medicaid"),
)


def filtered_reports_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    patient_filter: PatientFilter = PUBLISHED_SLICE,
) -> DataFrame:
    """Publish the KPIs, provider drill-down, tiles and tier distribution for matching patients.

    All eleven reports are materialized before any table under `filtered_reports` is overwritten.
    Returns the stored numeric values in long format, by report, row key and measure.
    """
    star = Filtered(spark, source, patient_filter).store_facts()
    folder = output_folder(spark, output)

    def compute(extract: Extract) -> tuple[Extract, DataFrame]:
        return extract, materialize(extract.report(spark, star, calendar))

    def publish(extract: Extract, df: DataFrame) -> DataFrame:
        stored_df = store(df, extract.path(f"{folder}/filtered_reports"))
        return figures(stored_df, extract.key).withColumn("report", F.lit(extract.name))

    reports = run_concurrently(
        spark, [partial(compute, extract) for extract in FILTERED_REPORTS]
    )
    measure_dfs = run_concurrently(
        spark, [partial(publish, *report) for report in reports]
    )
    return union_by_name(measure_dfs).select(
        "report", "key_1", "key_2", "key_3", "measure", "value"
    )
