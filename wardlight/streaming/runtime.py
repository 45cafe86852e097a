"""Helpers for starting streaming queries and upserting their output into tables."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.session import is_local_mode
from wardlight.sources.revisions import KeyedTable

# Defaults, unless set on the session. State grows with the data, so it is stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class LiveJob:
    """A job's streaming queries and a callable that reads their current output table."""

    queries: Sequence[StreamingQuery]
    current: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the table. If one fails, all are stopped."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.current()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, or with `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )
    settings = _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": _get_state_partition_count(spark)
    }
    with _settings_lock:
        # A query copies the session config on start, so the config can be restored immediately.
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_live_upsert(
    aggregate_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    name: str,
    every: str | None,
    initial_df: DataFrame | None = None,
) -> LiveJob:
    """Start a job that upserts the changed rows of a streaming aggregate into `live_<name>`.

    A new table is seeded with `initial_df`, if given. Each micro-batch writes one revision, so a
    batch replayed after a crash overwrites only its own output.
    """
    spark = aggregate_df.sparkSession
    table = KeyedTable(
        spark, f"{output_dir}/live_{name}", aggregate_df.schema, key_cols
    )
    if initial_df is not None and not table.exists():
        table.replace(initial_df, 0)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id + 1)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveJob([start(spark, writer, output_dir, name, every)], table.read)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    Each partition is a separate RocksDB instance, and the count cannot change as a cluster grows.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
