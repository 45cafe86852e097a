"""Publish the KPI library and the scores table as CSV extracts for BI tools."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.plans import campaigns, kpis, scoring
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import read_csv, read_header, write_csv
from wardlight.sources.folders import materialize, output_folder
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import DOUBLE, INT, LONG, SCORES, TEXT, schema_of
from wardlight.sources.star import Source, Star, open_star
from wardlight.sources.views import register_views

log = logging.getLogger(__name__)

PUBLISHED, SKIPPED = "ok", "skipped"
_STATUS_SCHEMA = schema_of(
    position=INT,
    extract_name=TEXT,
    status=TEXT,
    row_count=LONG,
    header=TEXT,
    error=TEXT,
)


@dataclass(frozen=True)
class Extract:
    """A named report extract, with the schema and key that downstream consumers rely on."""

    name: str
    report: Callable[[SparkSession, Source, Calendar], DataFrame]
    schema: StructType | None = None
    key: Sequence[str] = ("year_month",)

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}"

    def publish(self, star: Star, calendar: Calendar, folder: str) -> DataFrame:
        """Materialize the report, then write it, so a failed query leaves the old extract intact."""
        df = materialize(self.report(star.spark, star, calendar))
        write_csv(df, self.path(folder))
        return df

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_csv(spark, self.path(folder), self.schema)


KPI_LIBRARY = (
    Extract(
        "monthly_active_users",
        kpis.monthly_active_users,
        schema_of(
            year_month=TEXT,
            active_users=LONG,
            cumulative_enrolled=LONG,
            mau_rate_pct=DOUBLE,
        ),
    ),
    Extract(
        "participation_rate",
        kpis.participation_rate,
        schema_of(
            year_month=TEXT,
            panel_size=LONG,
            participating_patients=LONG,
            participation_rate_pct=DOUBLE,
            chronic_participants=LONG,
        ),
    ),
    Extract(
        "department_engagement",
        kpis.department_engagement,
        schema_of(
            department_name=TEXT,
            year_month=TEXT,
            total_events=LONG,
            active_patients=LONG,
            avg_session_sec=DOUBLE,
            engagement_rank_in_month=INT,
        ),
        key=("department_name", "year_month"),
    ),
    Extract(
        "cohort_retention",
        kpis.cohort_retention,
        schema_of(
            cohort_month=TEXT,
            cohort_patients=LONG,
            months_since_signup=INT,
            active_patients=LONG,
            retention_pct=DOUBLE,
        ),
        key=("cohort_month", "months_since_signup"),
    ),
    Extract(
        "noshow_telehealth_by_department",
        kpis.noshow_telehealth_by_department,
        schema_of(
            year_month=TEXT,
            department_name=TEXT,
            total_encounters=LONG,
            in_person_visits=LONG,
            telehealth_visits=LONG,
            telehealth_adoption_pct=DOUBLE,
            no_shows=LONG,
            no_show_rate_pct=DOUBLE,
        ),
        key=("year_month", "department_name"),
    ),
    Extract(
        "campaign_effectiveness",
        lambda spark, source, _: campaigns.campaign_effectiveness(spark, source),
        schema_of(
            campaign_id=TEXT,
            campaign_name=TEXT,
            patients_reached=LONG,
            patients_engaged=LONG,
            campaign_engagement_rate_pct=DOUBLE,
            avg_events_30d_before=DOUBLE,
            avg_events_30d_after=DOUBLE,
            avg_engagement_lift=DOUBLE,
        ),
        key=("campaign_id",),
    ),
    Extract(
        "nps_csat_trends",
        kpis.nps_csat_trends,
        schema_of(
            year_month=TEXT,
            responses=LONG,
            nps_score=DOUBLE,
            avg_csat=DOUBLE,
            nps_mom_change=DOUBLE,
            csat_mom_change=DOUBLE,
        ),
    ),
    Extract(
        "executive_summary",
        kpis.executive_summary,
        schema_of(
            year_month=TEXT,
            active_users=LONG,
            portal_events=LONG,
            avg_session_sec=DOUBLE,
            telehealth_visits=LONG,
            telehealth_adoption_pct=DOUBLE,
            no_show_rate_pct=DOUBLE,
            nps_score=DOUBLE,
            avg_csat=DOUBLE,
            campaign_touches=LONG,
            campaign_engaged=LONG,
        ),
    ),
)
SCORES_EXTRACT = Extract(
    SCORES.name,
    lambda spark, source, calendar: scoring.engagement_scores(
        spark, source, calendar.end
    ),
    SCORES.schema,
    key=(SCORES.key,),
)
EXTRACTS = {extract.name: extract for extract in (*KPI_LIBRARY, SCORES_EXTRACT)}


def sql_library(folder: str) -> list[Extract]:
    """Build an extract per local `.sql` file, in name order, to run as Spark SQL over the views.

    Extracts are named `sql_<file>` so that they cannot overwrite another job's output.
    """

    def run_sql_file(
        file: Path, spark: SparkSession, source: Source, calendar: Calendar
    ) -> DataFrame:
        register_views(spark, source, calendar)
        return spark.sql(file.read_text(encoding="utf-8"))

    files = sorted(file for file in Path(folder).iterdir() if file.suffix == ".sql")
    return [Extract(f"sql_{file.stem}", partial(run_sql_file, file)) for file in files]


def kpi_extracts_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    library: Sequence[Extract] = KPI_LIBRARY,
) -> DataFrame:
    """Publish the library's reports sequentially, logging and skipping any that fail.

    Returns a status row per report with the written extract's row count and header, or its error.
    """
    star = open_star(spark, source)
    folder = output_folder(spark, output)
    status_rows = []
    for position, extract in enumerate(library, start=1):
        try:
            extract.publish(star, calendar, folder)
            header = ",".join(read_header(spark, extract.path(folder)))
            result = (PUBLISHED, extract.read(spark, folder).count(), header, None)
        except Exception as error:
            log.exception("Skipped the extract %s", extract.name)
            result = (SKIPPED, None, None, f"{type(error).__name__}: {error}")
        status_rows.append((position, extract.name, *result))
    return literal_rows(spark, status_rows, _STATUS_SCHEMA)


def get_failed_extracts(status_df: DataFrame) -> dict[str, str]:
    """Map the name of each extract that `kpi_extracts_publish` skipped to its error message."""
    skipped = status_df.filter(status_df.status == SKIPPED)
    return dict(skipped.select("extract_name", "error").collect())


def engagement_scores_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish every enrolled patient's features, score and tier, and read the extract back."""
    folder = output_folder(spark, output)
    write_csv(
        scoring.engagement_scores(spark, source, as_of), SCORES_EXTRACT.path(folder)
    )
    return SCORES_EXTRACT.read(spark, folder)
