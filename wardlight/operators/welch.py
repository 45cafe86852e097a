"""Welch's t-test for two groups of unequal variance, as a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.student_t import two_sided_p_value

SIGNIFICANCE_LEVEL = 0.05
SMALLEST_REPORTED_P = 1e-12


@dataclass(frozen=True)
class Sample:
    """A sample's row predicate and the output column names for its size and mean."""

    holds: Column
    size_name: str
    mean_name: str


def welch_test(
    df: DataFrame,
    value_col: str,
    sample_a: Sample,
    sample_b: Sample,
    by: Sequence[str] = (),
) -> DataFrame:
    """Test the difference in mean `value_col` (`sample_a` minus `sample_b`) for each `by` group.

    The t-statistic, Welch-Satterthwaite degrees of freedom, two-sided p-value and significance
    flag are null when either sample has fewer than two values or both have zero variance.
    """
    moments = df.groupBy(*by).agg(
        _moments(F.when(sample_a.holds, F.col(value_col))).alias("a"),
        _moments(F.when(sample_b.holds, F.col(value_col))).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    variance_of_diff = a.variance_of_mean + b.variance_of_mean
    is_testable = (a.size > 1) & (b.size > 1) & (variance_of_diff > 0)
    dof = variance_of_diff**2 / sum(
        stats.variance_of_mean**2 / (stats.size - 1) for stats in (a, b)
    )
    p_value = F.col("p_value")
    return (
        moments.select(
            *by,
            a.size.alias(sample_a.size_name),
            b.size.alias(sample_b.size_name),
            a.mean.alias(sample_a.mean_name),
            b.mean.alias(sample_b.mean_name),
            F.when(is_testable, (a.mean - b.mean) / F.sqrt(variance_of_diff)).alias(
                "t_statistic"
            ),
            F.when(is_testable, dof).alias("degrees_of_freedom"),
        )
        .withColumn(
            "p_value",
            two_sided_p_value(F.col("t_statistic"), F.col("degrees_of_freedom")),
        )
        .withColumn(
            "p_value", F.when(p_value < SMALLEST_REPORTED_P, 0.0).otherwise(p_value)
        )
        .withColumn("significant", p_value < SIGNIFICANCE_LEVEL)
    )


def _moments(value: Column) -> Column:
    # Merging partial variances of a constant column can leave floating-point error instead of 0.
    variance = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value))
    return F.struct(
        F.count(value).alias("size"),
        F.avg(value).alias("mean"),
        F.try_divide(variance, F.count(value)).alias("variance_of_mean"),
    )
