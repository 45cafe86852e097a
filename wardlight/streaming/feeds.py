"""Helpers for reading and deduplicating streaming feeds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.tallies import union_by_name
from wardlight.sources.calendar import Calendar
from wardlight.sources.schemas import Table
from wardlight.sources.star import DataFrameSource


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under `<folder>/<table>`, oldest first."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table.name}")


def with_date_columns(
    feed: DataFrame, fact: Table, calendar: Calendar | None = None
) -> DataFrame:
    """Add `day` and `month_start` to a fact feed, filtering to the `calendar` range if given."""
    return DataFrameSource(feed.sparkSession, {fact.name: feed}).fact(fact, calendar)


def union_and_deduplicate(*streams: DataFrame, per: str | None = None) -> DataFrame:
    """Union the streams and deduplicate by source stream, `id` and the optional `per` column.

    IDs are kept in state indefinitely, so late rows are never dropped.
    """
    tagged_streams = [
        deduplicate_within_batches(stream).withColumn("feed", F.lit(i))
        for i, stream in enumerate(streams)
    ]
    dedup_keys = ["feed", "id"]
    return (
        union_by_name(tagged_streams)
        .dropDuplicates([*dedup_keys, per] if per else dedup_keys)
        .drop(*dedup_keys)
    )


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, as a map-side step before `dropDuplicates`.

    On a stream, Spark does not combine identical rows before shuffling them to the state store,
    so all rows for a hot patient key or a heavily duplicated ID would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
