"""Exactly-once ingestion of landed event files into the event fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wardlight.operators.joins import split_by_bitmap_filter
from wardlight.operators.versions import earliest_per_key
from wardlight.sources import landed
from wardlight.sources.folders import materialize
from wardlight.sources.id_index import IdIndex
from wardlight.sources.revisions import RevisionLog
from wardlight.sources.schemas import EVENTS, LONG
from wardlight.streaming.runtime import LiveJob, start

STORED_EVENTS_SCHEMA = StructType([*EVENTS.schema, StructField("line_id", LONG)])


def start_event_ingest(
    lines: DataFrame,
    existing_events: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveJob:
    """Start a job that appends new events from a stream of landed lines to `ingested_events`.

    The table is seeded from `existing_events`. The first line for each new ID is kept, stored rows
    are never updated, and rejected lines go to `ingest_quarantine`. The job's result contains the
    appended events and their source line IDs.

    Ingested IDs are tracked in an `IdIndex`, which is written in bulk; a state store would insert
    the existing IDs one at a time. Each batch checks this index instead of scanning the table.
    """
    spark = lines.sparkSession
    events_log = RevisionLog(
        spark, f"{output_dir}/ingested_events", STORED_EVENTS_SCHEMA
    )
    quarantine_log = RevisionLog(
        spark, f"{output_dir}/ingest_quarantine", landed.QUARANTINE_SCHEMA
    )
    id_index = IdIndex(spark, f"{output_dir}/ingested_ids", EVENTS.key)
    if not events_log.revisions():
        seed_df = existing_events.select(*EVENTS.columns)
        possible_duplicates, unique_rows = split_by_bitmap_filter(
            seed_df, id_index.seed(seed_df), EVENTS.key
        )
        events_log.write(
            unique_rows.union(possible_duplicates.distinct()).to(STORED_EVENTS_SCHEMA),
            0,
        )
    elif not id_index.is_seeded():
        raise FileNotFoundError(f"{output_dir} has events but no index of their ids")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = batch_id + 1
        parsed_df = materialize(landed.parse_lines(batch_df, EVENTS))
        quarantine_log.write(landed.rejected(parsed_df), revision)
        valid_df = landed.accepted(parsed_df).select(
            *EVENTS.sent_columns, *landed.LANDING_ORDER
        )
        earliest_df = materialize(
            earliest_per_key(valid_df, [EVENTS.key], landed.LANDING_ORDER)
        )
        events_log.write(
            id_index.unseen(earliest_df, revision).withColumnRenamed(
                "landed_at", "received_at"
            ),
            revision,
        )
        id_index.add(events_log.read_revisions([revision]), revision)

    def read_appended_events() -> DataFrame:
        return events_log.read_revisions(events_log.revisions()[1:]).select(
            *EVENTS.sent_columns, "line_id"
        )

    writer = lines.writeStream.foreachBatch(ingest_batch)
    return LiveJob(
        [start(spark, writer, output_dir, "event_ingest", every)], read_appended_events
    )
