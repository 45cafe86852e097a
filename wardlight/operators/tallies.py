"""Aggregation of additive measures, shared by all KPI plans.

Facts are pre-aggregated to a narrow key before being joined to a dimension. Even a patient with a
third of all events is reduced to one row per month, so downstream joins are not skewed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.bitsets import bitset, has_member
from wardlight.functions.metrics import ADDITIVE_MEASURES, additive_measure_columns
from wardlight.operators.copies import (
    deduplicate_with_counts,
    row_hash,
    sample_rows,
    estimate_frequencies,
    required_task_count,
)
from wardlight.sources.calendar import Calendar
from wardlight.sources.schemas import EVENTS, Table
from wardlight.sources.star import Star


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def totals(*dfs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Union the DataFrames, group on `by` and sum all other columns, replacing null sums with 0.

    This replaces a chain of null-safe full outer joins with a single aggregation. Pass a
    DataFrame with only the key columns to guarantee an output row for each of its keys.
    """
    combined_df = union_by_name(dfs)
    measures = (name for name in combined_df.columns if name not in by)
    return combined_df.groupBy(*by).agg(
        *(F.expr(f"coalesce(sum({n}), 0) AS {n}") for n in measures)
    )


def fact_totals(
    star: Star,
    fact: Table,
    calendar: Calendar | None,
    *keys: str,
    only: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Deduplicate a fact table and sum its additive measures, or those in `only`, by `keys`."""
    df = star.fact(fact, calendar)
    return sum_fact_rows(
        star, fact, df if where is None else df.filter(where), keys, only
    )


def sum_fact_rows(
    star: Star,
    fact: Table,
    df: DataFrame,
    keys: Sequence[str],
    only: Sequence[str] = (),
) -> DataFrame:
    """Like `fact_totals`, for rows that the caller has already filtered or added keys to."""
    measures = only or list(ADDITIVE_MEASURES[fact])
    projected_df = df.select(
        F.col(fact.key).alias("row_key"),
        *keys,
        *additive_measure_columns(fact, *measures),
    )
    if star.has_copies and "patient_id" in keys:
        return _sum_per_patient(projected_df, keys)
    return totals(star.without_copies(projected_df).drop("row_key"), by=keys)


def _sum_per_patient(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate and sum by `keys`, which must include `patient_id`, with bounded task sizes.

    Duplicates share a `patient_id`, so one shuffle by patient serves both steps and any downstream
    window or join by patient. Patients with enough rows to skew a task are pre-aggregated.
    """
    patient_hash = F.xxhash64("patient_id")
    estimate = estimate_frequencies(
        sample_rows(df), patient=patient_hash, row=row_hash(df)
    )
    num_partitions = required_task_count(estimate.rows)
    hot_key_counts = estimate.frequent["patient"]
    if num_partitions > 1:
        is_hot = patient_hash.isin(*hot_key_counts)
        deduplicated_df = deduplicate_with_counts(
            df.filter(is_hot), replace(estimate, rows=sum(hot_key_counts.values()))
        )
        hot_totals = totals(deduplicated_df.drop("row_key", "copies"), by=keys)
        df = union_by_name([df.filter(~is_hot), hot_totals]).repartition(
            num_partitions, "patient_id"
        )
    return totals(df.distinct().drop("row_key"), by=keys)


def count_patients(per_patient_df: DataFrame) -> DataFrame:
    """Add the `active_patients` measure to a DataFrame with one row per patient per group.

    Its sum is a distinct patient count, even across attributes that have one value per patient.
    """
    return per_patient_df.withColumn(
        "active_patients", F.col("patient_id").isNotNull().cast("int")
    )


def patient_months(
    star: Star, calendar: Calendar, only: Sequence[str] = ()
) -> DataFrame:
    """Return event measures and `active_patients` per month and patient, including null keys."""
    keys = ["month_start", "patient_id"]
    return count_patients(fact_totals(star, EVENTS, calendar, *keys, only=only))


def active_months(star: Star, calendar: Calendar) -> DataFrame:
    """Like `patient_months`, but without event measures, so duplicates cannot affect the result."""
    return distinct_months(star.fact(EVENTS, calendar), calendar)


def distinct_months(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the distinct (`month_start`, `patient_id`) pairs with the `active_patients` measure.

    Each patient's months are shuffled as a single bitset. The result stays partitioned by patient,
    so it needs no further shuffle for a join with patients or a window over a patient's months.
    """
    month_bitset = bitset(calendar.month_index("month_start"), calendar.month_count)
    exploded_months = F.posexplode(calendar.month_starts()).alias(
        "index", "month_start"
    )
    return count_patients(
        df.groupBy("patient_id")
        .agg(month_bitset.alias("months"))
        .select("patient_id", "months", exploded_months)
        .filter(has_member(F.col("months"), F.col("index")))
        .select("month_start", "patient_id")
    )
