"""A persistent ID index for deduplicating new rows without scanning the target table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.copies import (
    sample_rows,
    estimate_frequencies,
    required_task_count,
)
from wardlight.operators.joins import bitmap_prefilter
from wardlight.sources.revisions import MergingLog, RevisionLog
from wardlight.sources.schemas import INT, LONG, TEXT, schema_of

_BUCKETS = 1 << 20
_MAX_PUSHDOWN_BUCKETS = 2_000


class IdIndex:
    """IDs sorted by hash bucket, stored as a seed plus incremental revisions numbered from 1.

    Small lookups use predicate pushdown to read only their buckets' Parquet pages. Large lookups
    would touch most pages anyway, so they scan the index and shuffle only candidate matches.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.key = key
        fields = {"bucket": INT, key: TEXT}
        self._seed = RevisionLog(
            spark, f"{folder}/seed", schema_of(**fields, copies=LONG)
        )
        self._added = MergingLog(
            spark, f"{folder}/added", schema_of(**fields), ["bucket"]
        )

    def seed(self, df: DataFrame) -> DataFrame:
        """Initialize the index with the IDs in `df` and return the duplicated IDs."""
        ids = df.select(self._bucket(), self.key, F.lit(1).alias("copies"))
        key_hash = F.xxhash64(self.key)
        total_copies = F.sum("copies").alias("copies")
        frequencies = estimate_frequencies(sample_rows(ids), key=key_hash)
        is_hot_key = key_hash.isin(*frequencies.frequent["key"])
        hot_key_counts = (
            ids.filter(is_hot_key).groupBy("bucket", self.key).agg(total_copies)
        )

        num_partitions = max(required_task_count(frequencies.rows), 1)
        partition_id = (F.col("bucket") / _BUCKETS * num_partitions).cast("int")
        assigned_df = (
            ids.filter(~is_hot_key)
            .union(hot_key_counts)
            .withColumn("task", partition_id)
        )
        grouped = assigned_df.repartitionById(num_partitions, "task").groupBy(
            "task", "bucket", self.key
        )
        self._seed.write(grouped.agg(total_copies).sortWithinPartitions("bucket"), 0)
        return self._seed.read().filter("copies > 1").select(self.key)

    def is_seeded(self) -> bool:
        return bool(self._seed.revisions())

    def add(self, df: DataFrame, revision: int) -> None:
        """Write the IDs in `df` as the next revision, or as a retry of the latest one."""
        self._added.append(df.select(self._bucket(), self.key), revision)

    def unseen(self, df: DataFrame, revision: int) -> DataFrame:
        """Return rows whose ID was not indexed before `revision`. `df` should be materialized."""
        existing_ids = (
            self._seed.read().drop("copies").union(self._added.read(before=revision))
        )
        buckets = [
            row.bucket
            for row in df.select(self._bucket()).take(_MAX_PUSHDOWN_BUCKETS + 1)
        ]
        if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
            existing_ids = existing_ids.filter(F.col("bucket").isin(buckets))
        candidates = bitmap_prefilter(existing_ids.select(self.key), df, self.key)
        return df.join(candidates.hint("merge"), self.key, "left_anti")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), _BUCKETS).cast("int").alias("bucket")
