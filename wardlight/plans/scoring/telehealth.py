"""Compare engagement scores by telehealth adoption using t-tests and box plot statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.ratios import FLOAT_TOLERANCE
from wardlight.operators.welch import Sample, welch_test
from wardlight.plans.scoring.features import score_inputs, with_visits
from wardlight.plans.scoring.score import score_population
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.folders import materialize
from wardlight.sources.star import Source, Star, open_star

FENCE_IQRS = 1.5
_DAYS_PER_YEAR = 365


def telehealth_welch_test(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run Welch's t-test on engagement scores (telehealth adopters minus non-adopters)."""
    return adoption_test(_scores_with_visits(open_star(spark, source), as_of))


def telehealth_test_by_stratum(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The same test among patients alike in chronic condition and whole years of tenure.

    A gap that vanishes within the strata is explained by them rather than by telehealth.
    """
    tenure_years = F.floor(F.col("tenure_days") / _DAYS_PER_YEAR).cast("int")
    scores = _scores_with_visits(open_star(spark, source), as_of).withColumn(
        "tenure_years", tenure_years
    )
    return adoption_test(scores, by=["chronic_condition_flag", "tenure_years"])


def telehealth_score_boxplot(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return score quartiles, whiskers and outlier counts for adopters and non-adopters."""
    return adoption_boxplot(_scores_with_visits(open_star(spark, source), as_of))


def telehealth_score_outliers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return patients whose score falls outside the IQR fences of their adoption group."""
    scores = _with_adoption_group(_scores_with_visits(open_star(spark, source), as_of))
    return (
        _flag_outliers(scores, _histogram(scores))
        .dropna(subset=["side"])
        .select("group_name", "patient_id", "engagement_score", "side")
    )


def adoption_test(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's t-test on a DataFrame with `engagement_score` and `telehealth_visits`."""
    return welch_test(
        scores.dropna(subset=["engagement_score"]),
        "engagement_score",
        Sample(_is_adopter(), "adopters", "adopter_mean"),
        Sample(~_is_adopter(), "non_adopters", "non_adopter_mean"),
        by,
    )


def adoption_boxplot(scores: DataFrame) -> DataFrame:
    """Compute box plot statistics from the `engagement_score` and `telehealth_visits` columns."""
    histogram = _histogram(_with_adoption_group(scores))
    inlier_score = F.when(F.col("side").isNull(), F.col("engagement_score"))

    def count_outliers(side: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("side") == side, F.col("patients"))))

    return (
        _flag_outliers(histogram, histogram)
        .groupBy("group_name")
        .agg(
            F.sum("patients").alias("patients"),
            *(
                F.max(quartile).alias(quartile)
                for quartile in ("q1", "median_score", "q3")
            ),
            F.least(F.min(inlier_score), F.max("q1")).alias("whisker_low"),
            F.greatest(F.max(inlier_score), F.max("q3")).alias("whisker_high"),
            count_outliers("low").alias("low_outliers"),
            count_outliers("high").alias("high_outliers"),
        )
    )


def _scores_with_visits(star: Star, as_of: date) -> DataFrame:
    population = star.unfiltered()
    features = with_visits(score_inputs(population, as_of), population, as_of)
    return star.restrict(score_population(materialize(features)))


def _is_adopter() -> Column:
    return F.col("telehealth_visits") > 0


def _with_adoption_group(scores: DataFrame) -> DataFrame:
    group = F.when(_is_adopter(), "adopters").otherwise("non_adopters")
    return scores.dropna(subset=["engagement_score"]).withColumn("group_name", group)


def _histogram(scores: DataFrame) -> DataFrame:
    """Count patients by group and score. One-decimal scores give at most 1,001 rows per group."""
    return scores.groupBy("group_name", "engagement_score").agg(
        F.count("*").alias("patients")
    )


def _flag_outliers(df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add the group's quartiles and a `side` column: low or high for outliers, otherwise null."""
    quartiles = {"q1": 0.25, "median_score": 0.5, "q3": 0.75}
    group_quartiles = histogram.groupBy("group_name").agg(
        *(
            F.percentile("engagement_score", quantile, F.col("patients")).alias(name)
            for name, quantile in quartiles.items()
        )
    )
    score = F.col("engagement_score")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = FENCE_IQRS * (q3 - q1) + FLOAT_TOLERANCE
    side = F.when(score < q1 - fence_offset, "low").when(
        score > q3 + fence_offset, "high"
    )
    return df.join(F.broadcast(group_quartiles), "group_name").withColumn("side", side)
