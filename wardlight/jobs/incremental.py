"""Refresh stored tables incrementally, without a full rebuild."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bands import tier_order
from wardlight.functions.metrics import AVG_SESSION
from wardlight.functions.periods import year_month
from wardlight.operators.tallies import patient_months, totals
from wardlight.plans.scoring.score import scored_patients
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize, output_folder
from wardlight.sources.intake import Intake
from wardlight.sources.revisions import KeyedTable, MergingLog
from wardlight.sources.schemas import DATE, DOUBLE, EVENTS, INT, LONG, TEXT, schema_of
from wardlight.sources.star import DataFrameSource, Source, Star, open_star

DEFAULT_LOAD_CUTOFFS = (datetime(2026, 7, 1), datetime(2026, 8, 1))
DEFAULT_REFRESH_DATES = (DEFAULT_AS_OF - timedelta(days=30), DEFAULT_AS_OF)


class MonthlyActivity:
    """A stored monthly activity table, updated by event loads numbered sequentially from 1.

    Event totals are summed across loads, so an event must not appear in more than one load. A
    separate state table tracks the patients already counted in each month.
    """

    _SCHEMA = schema_of(
        month_start=DATE,
        active_patients=LONG,
        portal_events=LONG,
        session_seconds=LONG,
        timed_events=LONG,
        first_load_events=LONG,
        first_load=INT,
        last_load=INT,
    )

    def __init__(self, spark: SparkSession, folder: str, calendar: Calendar) -> None:
        self.calendar = calendar
        self.months = KeyedTable(
            spark, f"{folder}/monthly_activity", self._SCHEMA, ["month_start"]
        )
        key_schema = schema_of(month_start=DATE, patient_id=TEXT)
        self._counted = MergingLog(
            spark, f"{folder}/counted_patients", key_schema, key_schema.names
        )

    def last_load(self) -> int:
        """Return the ID of the last completed load, or 0 if there is none."""
        return self.months.last_revision() or 0

    def apply(self, load_id: int, events: DataFrame) -> None:
        """Upsert the months affected by the load. Do nothing if the load has already completed."""
        if load_id <= self.last_load():
            return
        batch_source = DataFrameSource(events.sparkSession, {EVENTS.name: events})
        batch_activity = materialize(patient_months(batch_source, self.calendar))
        is_affected = F.col("month_start").isin(
            batch_activity.agg(F.collect_set("month_start")).first()[0]
        )

        join_keys = ["month_start", "patient_id"]
        existing_keys = self._counted.read(before=load_id).filter(is_affected)
        unmatched_df = batch_activity.dropna(subset=join_keys).join(
            existing_keys, join_keys, "left_anti"
        )
        new_keys = materialize(unmatched_df.select(*join_keys))
        self._counted.append(new_keys, load_id)

        monthly_totals = totals(
            self.months.read().filter(is_affected),
            batch_activity.drop("patient_id", "active_patients"),
            new_keys.select("month_start", F.lit(1).alias("active_patients")),
            by=["month_start"],
        )
        audit_columns = {
            "first_load": F.coalesce(
                F.nullifzero("first_load").cast("int"), F.lit(load_id)
            ),
            "first_load_events": F.coalesce(
                F.nullifzero("first_load_events"), "portal_events"
            ),
            "last_load": F.lit(load_id),
        }
        self.months.upsert(monthly_totals.withColumns(audit_columns), load_id)

    def read(self) -> DataFrame:
        """Return each month's KPIs, first and last load IDs, and count of late-arriving events."""
        return self.months.read().select(
            year_month(),
            F.col("active_patients").alias("active_users"),
            "portal_events",
            AVG_SESSION.rounded(0).alias("avg_session_sec"),
            "first_load",
            "last_load",
            (F.col("portal_events") - F.col("first_load_events")).alias("added_events"),
        )


class StoredScores:
    """A stored table of each patient's score and tier from the latest and previous refreshes."""

    _SCHEMA = schema_of(
        patient_id=TEXT,
        engagement_score=DOUBLE,
        engagement_tier=TEXT,
        previous_score=DOUBLE,
        previous_tier=TEXT,
        movement=TEXT,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/scores", self._SCHEMA, ["patient_id"])

    def refresh(self, star: Star, as_of: date) -> None:
        """Upsert the scores for `as_of`, unless the table is already at that date or later."""
        revision = int(f"{as_of:%Y%m%d}")
        if revision <= (self.table.last_revision() or 0):
            return
        previous = self.table.read().select(
            "patient_id",
            F.col("engagement_score").alias("previous_score"),
            F.col("engagement_tier").alias("previous_tier"),
            F.lit(True).alias("was_stored"),
        )
        tier_delta = tier_order(F.col("engagement_tier")) - tier_order(
            F.col("previous_tier")
        )
        movement = (
            F.when(F.col("was_stored").isNull(), "new")
            .when(tier_delta > 0, "up")
            .when(tier_delta < 0, "down")
            .when(tier_delta == 0, "same")
            .otherwise("unknown")
        )
        merged = scored_patients(star, as_of).join(previous, "patient_id", "left")
        self.table.upsert(merged.withColumn("movement", movement), revision)


def incremental_month_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    cutoffs: Sequence[datetime] = DEFAULT_LOAD_CUTOFFS,
) -> DataFrame:
    """Refresh monthly activity with one load per new cutoff and one for the remaining events.

    Rerun whenever new events arrive. The job ingests only unprocessed events, writes nothing if
    there are none, and resumes from the first incomplete load after an interruption.
    """
    folder = output_folder(spark, output)
    activity = MonthlyActivity(spark, folder, calendar)
    intake = Intake(spark, f"{folder}/activity_loads", EVENTS, "received_at")
    events = open_star(spark, source).read(EVENTS)
    for load_id, batch_df in intake.loads(events, cutoffs, activity.last_load()):
        activity.apply(load_id, batch_df)
    return activity.read()


def scores_refresh_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of_dates: Sequence[date] = DEFAULT_REFRESH_DATES,
) -> DataFrame:
    """Upsert scores for each date in order and return the table with the latest tier changes."""
    star = open_star(spark, source)
    scores = StoredScores(spark, output_folder(spark, output))
    for as_of in sorted(as_of_dates):
        scores.refresh(star, as_of)
    return scores.table.read()
