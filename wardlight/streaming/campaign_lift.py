"""Streaming campaign lift computed from the response and event feeds.

A stream-stream join would match every touch of a patient with every event indefinitely. Instead,
both feeds are aggregated by patient and day into a ledger, and each micro-batch reads only the date
buckets (`stretch`) it could affect. The ledger is compacted as it grows and kept sorted by bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.ratios import ratio
from wardlight.operators.day_windows import after, before, nearby_days, stretch
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.tallies import union_by_name, totals
from wardlight.plans.campaigns.lift import LIFT_WINDOW_DAYS
from wardlight.sources.folders import materialize
from wardlight.sources.revisions import MergingLog, RevisionLog
from wardlight.sources.schemas import DATE, EVENTS, LONG, RESPONSES, TEXT, schema_of
from wardlight.streaming.feeds import with_date_columns, union_and_deduplicate
from wardlight.streaming.runtime import LiveJob, start

_LEDGER_SCHEMA = schema_of(
    patient_id=TEXT, stretch=LONG, day=DATE, campaign_id=TEXT, events=LONG, touches=LONG
)
_TOTALS_SCHEMA = schema_of(
    campaign_id=TEXT,
    touches=LONG,
    events_before=LONG,
    events_after=LONG,
    active_touches=LONG,
)


def start_campaign_lift(
    responses: DataFrame,
    events: DataFrame,
    campaigns: DataFrame,
    output_dir: str,
    every: str | None = None,
    window_days: int = LIFT_WINDOW_DAYS,
) -> LiveJob:
    """Start a job that updates campaign totals, regardless of arrival order or lateness."""
    spark = responses.sparkSession
    ledger = MergingLog(
        spark, f"{output_dir}/lift_ledger", _LEDGER_SCHEMA, ["stretch", "patient_id"]
    )
    totals_log = RevisionLog(
        spark, f"{output_dir}/live_campaign_totals", _TOTALS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = batch_id + 1
        daily_counts = totals(batch_df, by=["patient_id", "day", "campaign_id"])
        new_entries = materialize(
            daily_counts.withColumn("stretch", stretch("day", window_days))
        )
        ledger.append(new_entries, revision)
        history = ledger.read(before=revision)
        previous_totals = []
        if revision > 1:
            history = _prune_history(history, new_entries)
            previous_totals = [
                totals_log.read_revisions([revision - 1]).drop("revision")
            ]
        deltas = _batch_deltas(new_entries, history, window_days)
        updated_totals = totals(*previous_totals, deltas, by=["campaign_id"])
        totals_log.write(
            updated_totals.join(campaigns, "campaign_id", "left_semi"), revision
        )

    def read_current_lift() -> DataFrame:
        latest_totals = totals_log.read_revisions(totals_log.revisions()[-1:]).drop(
            "revision"
        )
        lift = F.col("events_after") - F.col("events_before")
        return latest_totals.withColumn("avg_lift", ratio(lift, "touches"))

    writer = _deduplicated_activity(responses, events).writeStream.foreachBatch(
        process_batch
    )
    return LiveJob(
        [start(spark, writer, output_dir, "campaign_lift", every)], read_current_lift
    )


def _deduplicated_activity(responses: DataFrame, events: DataFrame) -> DataFrame:
    """Union and deduplicate campaign touches and dated events that have a patient ID."""
    patient_day_cols = ["patient_id", "day"]
    touch_rows = with_date_columns(responses, RESPONSES).select(
        F.col("response_id").alias("id"),
        *patient_day_cols,
        "campaign_id",
        F.lit(1).alias("touches"),
    )
    event_rows = with_date_columns(events, EVENTS).select(
        F.col("event_id").alias("id"), *patient_day_cols, F.lit(1).alias("events")
    )
    return union_and_deduplicate(
        touch_rows.dropna(subset=["patient_id", "campaign_id"]), event_rows.dropna()
    )


def _batch_deltas(
    new_entries: DataFrame, history: DataFrame, window_days: int
) -> DataFrame:
    """Compute campaign deltas from new touches and from matches with a new touch or event.

    Daily `touches` and `events` include the current batch; the `seen_` columns exclude it. A touch
    is newly active if an event follows it, unless it was already active before this batch.
    """
    seen_entries = history.withColumns(
        {"seen_touches": F.col("touches"), "seen_events": F.col("events")}
    )
    all_entries = union_by_name([new_entries, seen_entries])

    def sum_daily(count_col: str, *keys: str) -> DataFrame:
        rows = all_entries.filter(F.col(count_col) > 0).select(
            *keys, count_col, f"seen_{count_col}"
        )
        return totals(rows, by=keys)

    touch_keys = ("campaign_id", "patient_id", "day")
    pairs = nearby_days(
        sum_daily("touches", *touch_keys),
        sum_daily("events", "patient_id", "day"),
        window_days,
    )
    new_matches = F.col("touches") * F.col("events") - F.col("seen_touches") * F.col(
        "seen_events"
    )
    previously_active = F.when(
        F.col("seen_events") > 0, F.col("seen_touches")
    ).otherwise(0)
    match_deltas = pairs.groupBy(*touch_keys).agg(
        F.sum(before(new_matches)).alias("events_before"),
        F.sum(after(new_matches)).alias("events_after"),
        (F.max(after(F.col("touches"))) - F.max(after(previously_active))).alias(
            "active_touches"
        ),
    )
    return union_by_name(
        [
            new_entries.select("campaign_id", "touches"),
            match_deltas.drop("patient_id", "day"),
        ]
    )


def _prune_history(history: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Filter history to the affected patients and buckets, enabling Parquet data skipping.

    A new entry affects touches up to one window away, and those need events up to one window
    further. A bucket spans two windows, so an entry's own bucket and the two adjacent ones cover
    that range. Other touches in those buckets have no new matches and do not change the totals.
    """
    nearby_buckets = F.explode(
        F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)
    ).alias("stretch")
    affected_keys = materialize(
        new_entries.select("patient_id", nearby_buckets).distinct()
    )
    bucket_ids = affected_keys.agg(F.collect_set("stretch")).first()[0]
    return history.filter(F.col("stretch").isin(bucket_ids)).join(
        broadcast_if_small(affected_keys), affected_keys.columns, "left_semi"
    )
