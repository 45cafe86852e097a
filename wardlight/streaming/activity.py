"""Streaming aggregations of monthly and daily portal activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.metrics import AVG_SESSION, ADDITIVE_MEASURES
from wardlight.functions.periods import year_month
from wardlight.functions.sketches import patient_sketch
from wardlight.operators.tallies import totals
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import EVENTS
from wardlight.streaming.feeds import with_date_columns, union_and_deduplicate
from wardlight.streaming.runtime import LiveJob, start_live_upsert, start

ALLOWED_LATENESS_DAYS = 7


def start_monthly_activity(
    events: DataFrame,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
) -> LiveJob:
    """Start a stream that upserts raw row counts and approximate active users per month.

    State per month is limited to two values and a fixed-size HyperLogLog sketch.
    """
    monthly = (
        with_date_columns(events, EVENTS, calendar)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("rows_received"),
            F.max("day").alias("latest_event_date"),
            F.hll_sketch_estimate(patient_sketch()).alias("approx_active_users"),
        )
        .select(
            year_month(), "rows_received", "latest_event_date", "approx_active_users"
        )
    )
    return start_live_upsert(
        monthly, ["year_month"], output, "monthly_activity", trigger_interval
    )


def start_daily_activity(
    events: DataFrame,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> LiveJob:
    """Start streams that upsert daily activity and route late-arriving events to `late_events`.

    A day's metrics are final after `allowed_lateness_days`; later events only increment its late
    count. Lateness is based on each row's `received_at`, not on processing time.

    No watermark is set, so files may arrive in any order and with any delay, and each new ID is
    counted once. Event IDs and each day's patients are kept in a partitioned, on-disk state store.
    """
    is_late = F.coalesce(
        F.datediff("received_at", "day") > allowed_lateness_days, F.lit(False)
    )
    flagged_df = with_date_columns(events, EVENTS, calendar).withColumn(
        "is_late", is_late
    )
    late_df = union_and_deduplicate(
        flagged_df.filter("is_late").select(
            F.col("event_id").alias("id"), *EVENTS.columns
        )
    )
    late_writer = late_df.writeStream.format("parquet").option(
        "path", f"{output}/late_events"
    )
    daily_job = start_live_upsert(
        _aggregate_daily(flagged_df),
        ["event_date"],
        output,
        "daily_activity",
        trigger_interval,
    )
    late_query = start(
        events.sparkSession, late_writer, output, "late_events", trigger_interval
    )
    return LiveJob([*daily_job.queries, late_query], daily_job.current)


def _aggregate_daily(df: DataFrame) -> DataFrame:
    is_on_time = ~F.col("is_late")

    def select_keyed_measures(
        key: str, stream: DataFrame, *measures: Column
    ) -> DataFrame:
        return stream.dropna(subset=[key]).select(
            F.col(key).alias("id"), "event_date", *measures
        )

    measures = [
        F.when(is_on_time, F.expr(expr)).alias(name)
        for name, expr in ADDITIVE_MEASURES[EVENTS].items()
    ]
    late_flag = F.col("is_late").cast("int").alias("late_events")
    active_flag = F.lit(1).alias("active_patients")
    events = select_keyed_measures("event_id", df, *measures, late_flag)
    patient_activity = select_keyed_measures(
        "patient_id", df.filter(is_on_time), active_flag
    )
    return totals(
        union_and_deduplicate(events, patient_activity, per="event_date"),
        by=["event_date"],
    ).select(
        "event_date",
        "portal_events",
        "active_patients",
        AVG_SESSION.exact().alias("avg_session_sec"),
        "late_events",
    )
