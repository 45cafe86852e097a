"""Seeded stratified sampling with exact sample sizes, for groups of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.joins import broadcast_if_small
from wardlight.sources.folders import materialize

DEFAULT_SEED = 42
_BUCKET_BITS = 12


def draw(
    df: DataFrame,
    group_col: str,
    id_col: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Add `group_size`, `sample_size` and a `drawn` flag set on exactly that many rows per group.

    `sample_size_fn` maps a group's size to its sample size. `group_col` must not be null, and
    `id_col` must be unique within a group. Each row gets a hash-based sort key (`ticket`) and the
    lowest keys are selected, so the sample does not depend on row order or partitioning.

    To avoid sorting whole groups, rows are counted in 4,096 buckets by their leading hash bits,
    and only the bucket containing the cutoff is ranked. `df` is scanned three times.
    """
    hash_col = F.xxhash64(F.lit(seed), group_col, id_col)
    hashed_df = df.withColumns(
        {
            "ticket": F.struct(hash_col.alias("number"), F.col(id_col).alias("member")),
            "bucket": F.shiftright(hash_col, 64 - _BUCKET_BITS),
        }
    )
    cutoff_buckets = broadcast_if_small(
        materialize(_cutoff_buckets(hashed_df, group_col, sample_size_fn))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, "bucket").orderBy("ticket")
    )
    cutoffs = (
        hashed_df.select(group_col, "bucket", "ticket")
        .join(cutoff_buckets, [group_col, "bucket"])
        .withColumn("place", rank_in_bucket + F.col("earlier"))
        .filter(F.col("place") == F.col("last_place"))
        .select(
            group_col, "group_size", "sample_size", F.col("ticket").alias("last_ticket")
        )
    )
    is_sampled = (F.col("sample_size") > 0) & (F.col("ticket") <= F.col("last_ticket"))
    return hashed_df.join(broadcast_if_small(materialize(cutoffs)), group_col).select(
        *df.columns, "group_size", "sample_size", is_sampled.alias("drawn")
    )


def _cutoff_buckets(
    hashed_df: DataFrame, group_col: str, sample_size_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's cutoff bucket, with the row count of preceding buckets in `earlier`."""
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank_in_bucket = F.col("last_place") - F.col("earlier")
    return (
        hashed_df.groupBy(group_col, "bucket")
        .agg(F.count("*").alias("tickets"))
        .withColumn("earlier", F.zeroifnull(F.sum("tickets").over(preceding_window)))
        .withColumn("group_size", F.sum("tickets").over(group_window))
        .withColumn(
            "sample_size",
            F.least(sample_size_fn(F.col("group_size")).cast("long"), "group_size"),
        )
        .withColumn("last_place", F.greatest("sample_size", F.lit(1)))
        .filter(rank_in_bucket.between(1, F.col("tickets")))
    )
