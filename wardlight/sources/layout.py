"""Deduplicate a raw fact table and cluster it for warehouse storage in a single shuffle."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.periods import month_start
from wardlight.operators.copies import estimate_frequencies, required_task_count
from wardlight.sources.literals import literal_array
from wardlight.sources.schemas import INT, LONG, Table


def merge_duplicates(table: Table, df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate on the source columns, summing `copies` and keeping the earliest arrival time."""
    return df.groupBy(*partition_cols, *table.sent_columns).agg(
        *(F.min(name).alias(name) for name in table.added_on_arrival),
        F.sum("copies").alias("copies"),
    )


def cluster_for_storage(fact: Table, df: DataFrame, sample: DataFrame) -> DataFrame:
    """Add `month_start`, merge duplicates and sort each partition by month, patient and day.

    Duplicates share a month, patient and key, so partitioning on these also co-locates them.
    To limit skew, high-volume patients are distributed by key and hot keys are pre-aggregated.
    `sample` is only used to size the partitions.
    """
    derived_cols = {"month_start": month_start(fact.date_column)}
    df = df.withColumns(derived_cols)
    sample = sample.withColumns(derived_cols)
    month_hash, patient_hash, key_hash = map(
        F.xxhash64, ("month_start", "patient_id", fact.key)
    )
    frequencies = estimate_frequencies(
        sample, month=month_hash, patient=patient_hash, key=key_hash
    )
    is_hot_key = key_hash.isin(*frequencies.frequent["key"])
    preaggregated_df = merge_duplicates(fact, df.filter(is_hot_key), "month_start")

    hot_month_counts = frequencies.frequent["month"]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_shared_partitions = max(
        required_task_count(frequencies.rows - sum(hot_month_counts.values())),
        parallelism,
    )
    distribution_key = F.when(
        patient_hash.isin(*frequencies.frequent["patient"]), key_hash
    ).otherwise(patient_hash)
    num_partitions, partition_id = _assign_partitions(
        month_hash, distribution_key, hot_month_counts, num_shared_partitions
    )
    assigned_df = (
        df.filter(~is_hot_key)
        .unionByName(preaggregated_df)
        .withColumn("task", partition_id)
    )
    return (
        merge_duplicates(
            fact,
            assigned_df.repartitionById(num_partitions, "task"),
            "task",
            "month_start",
        )
        .drop("task")
        .sortWithinPartitions("month_start", "patient_id", fact.date_column)
    )


def _assign_partitions(
    month_hash: Column,
    distribution_key: Column,
    hot_month_counts: Mapping[int, int],
    num_shared_partitions: int,
) -> tuple[int, Column]:
    """Return the partition count and ID expression. Only hot months get dedicated partitions."""
    partition_counts = [
        required_task_count(row_count) for row_count in hot_month_counts.values()
    ]
    *offsets, num_partitions = accumulate(
        partition_counts, initial=num_shared_partitions
    )
    hot_months = literal_array(list(hot_month_counts), LONG)
    offset, count = (
        F.map_from_arrays(hot_months, literal_array(values, INT))[month_hash]
        for values in (offsets, partition_counts)
    )
    partition_id = F.coalesce(
        offset + F.pmod(distribution_key, count),
        F.pmod(month_hash, num_shared_partitions),
    )
    return num_partitions, partition_id.cast("int")
