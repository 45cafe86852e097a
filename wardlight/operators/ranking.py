"""Distributed running totals and row numbers for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.joins import join_null_safe
from wardlight.sources.folders import materialize


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each named measure, including the current row.

    `order_by` must have no ties within a group. Rows are range-partitioned evenly, and each
    partition's cumulative sums are offset by the totals of the preceding partitions. Range
    boundaries are sampled, so the partitioned data is materialized to keep task retries consistent.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    materialized_df = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id())
    )
    partition_cols = [*within, "slice"]

    offset_window = (
        Window.partitionBy(*within)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in measures
    ]
    offsets = (
        materialized_df.groupBy(*partition_cols)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(*partition_cols, F.struct(*offset_cols).alias("carry"))
    )

    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = materialized_df.withColumns(
        {name: F.sum(expr).over(local_window) for name, expr in measures.items()}
    )
    return (
        join_null_safe(local_totals, offsets, partition_cols)
        .withColumns({name: F.col(name) + F.col("carry")[name] for name in measures})
        .drop("slice", "carry")
    )


def row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties within a group."""
    return running_totals(df, {output_col: F.lit(1)}, order_by, within)
