"""Duplicate counting for mostly unique rows, with bounded task sizes.

A plain aggregation first builds a map-side hash table. For mostly unique rows, that table is as
large as the task's input and barely reduces it, so this module repartitions before aggregating.
Sampling only determines the partitioning: every row is counted and the results are exact.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import bitmap_prefilter
from wardlight.sources.folders import materialize

ROWS_PER_TASK = 400_000
ROWS_PER_SAMPLED_ROW = 200
_FREQUENT_SHARE_OF_TASK = 1 / 4


@dataclass(frozen=True)
class FrequencyEstimate:
    """Estimated row counts, in total and for each frequent value of each named hash."""

    rows: int
    frequent: dict[str, dict[int, int]]


def required_task_count(rows: int) -> int:
    return ceil(rows / ROWS_PER_TASK)


def sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(1 / ROWS_PER_SAMPLED_ROW, seed=0)


def estimate_frequencies(sample: DataFrame, **hashes: Column) -> FrequencyEstimate:
    """Estimate the total row count and the frequent values of each hash from a sample.

    A value is frequent if its rows fill a large share of a task, so there are only a few per task.
    """
    hash_structs = (
        F.struct(F.lit(name).alias("name"), expr.alias("value"))
        for name, expr in hashes.items()
    )
    is_frequent = F.col("rows") >= ROWS_PER_TASK * _FREQUENT_SHARE_OF_TASK
    total_count, frequent = (
        sample.select(F.inline(F.array(*hash_structs)))
        .groupBy("name", "value")
        .agg((F.count("*") * ROWS_PER_SAMPLED_ROW).alias("rows"))
        .agg(
            F.zeroifnull(F.sum("rows")),
            F.collect_list(F.when(is_frequent, F.struct("*"))),
        )
        .first()
    )
    by_name = {
        name: {value: n for hash_name, value, n in frequent if hash_name == name}
        for name in hashes
    }
    return FrequencyEstimate(total_count // len(hashes), by_name)


def row_hash(rows: DataFrame) -> Column:
    return F.xxhash64(*rows.columns)


def deduplicate_with_counts(
    rows: DataFrame, estimate: FrequencyEstimate | None = None
) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`.

    Heavily duplicated rows are pre-aggregated before the shuffle. `rows` is scanned more than
    once; to save a scan, pass an `estimate` computed with `row_hash` under the name `row`.
    """
    hash_col = row_hash(rows)
    return _count_partitioned(
        rows,
        hash_col,
        estimate or estimate_frequencies(sample_rows(rows), row=hash_col),
    )


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Like `deduplicate_with_counts`, but return only rows that occur more than once.

    For large inputs, only the hashes are shuffled at first. Rows with a duplicate hash are then
    compared on all columns.
    """
    hash_col = row_hash(rows)
    estimate = estimate_frequencies(sample_rows(rows), row=hash_col)
    if estimate.rows <= ROWS_PER_TASK:
        return deduplicate_with_counts(rows, estimate).filter("copies > 1")
    hashed_df = rows.withColumn("row_hash", hash_col)
    duplicate_hashes = _count_partitioned(
        hashed_df.select("row_hash"), F.col("row_hash"), estimate
    ).filter("copies > 1")
    candidates = materialize(
        bitmap_prefilter(hashed_df, duplicate_hashes, "row_hash").drop("row_hash")
    )
    return deduplicate_with_counts(candidates).filter("copies > 1")


def _count_partitioned(
    rows: DataFrame, hash_col: Column, estimate: FrequencyEstimate
) -> DataFrame:
    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    if estimate.rows <= ROWS_PER_TASK:
        return count_occurrences(rows)
    is_frequent = hash_col.isin(*estimate.frequent["row"])
    num_partitions = required_task_count(estimate.rows)
    partition_id = F.pmod(hash_col, num_partitions).cast("int")
    partitioned_df = (
        rows.filter(~is_frequent)
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return (
        count_occurrences(partitioned_df)
        .drop("task")
        .union(count_occurrences(rows.filter(is_frequent)))
    )
