"""The 0-100 engagement score: a weighted sum of four signals, min-max scaled over all patients."""

import math
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.bands import TIERS, engagement_tier, tier_order
from wardlight.functions.ratios import percent, round_half_even
from wardlight.operators.tallies import totals
from wardlight.plans.scoring.features import all_features, impute_csat, score_inputs
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import SCORES, TEXT, schema_of
from wardlight.sources.star import Source, Star, open_star

# The maximum points per signal, and the caps used to clip outliers before scaling.
WEIGHTS = {"recency": 40, "frequency": 30, "depth": 20, "breadth": 10}
IDLE_DAYS_CAP = 180
FREQUENCY_CAP_QUANTILE = 0.98

_APPROXIMATE_CAP_ACCURACY = 10_000


def engagement_scores(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the BI lookup table with each enrolled patient's features, score and tier."""
    return scored_features(open_star(spark, source), as_of).select(*SCORES.columns)


def engagement_score_components(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Return each patient's score and tier with the four component signals, scaled to 0..1.

    Pass custom `weights` to see the scores under a different weighting.
    """
    signals = scored_patients(open_star(spark, source), as_of).select(
        "patient_id", *WEIGHTS
    )
    return with_score_and_tier(signals, weights)


def engagement_scores_approx(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute scores with a frequency cap from a fixed-size sketch (at most 0.01% rank error)."""
    cap = F.percentile_approx(
        "events_90d", FREQUENCY_CAP_QUANTILE, _APPROXIMATE_CAP_ACCURACY
    )
    star = open_star(spark, source)
    features = materialize(score_inputs(star.unfiltered(), as_of))
    return star.restrict(score_population(features, cap)).select(
        "patient_id",
        "events_90d",
        "frequency_cap",
        "engagement_score",
        "engagement_tier",
    )


def tier_distribution(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the count and share of scored patients in each of the four tiers, in display order."""
    return tier_shares(scored_patients(open_star(spark, source), as_of))


def scored_patients(star: Star, as_of: date) -> DataFrame:
    """Return enrolled patients with their score inputs, signals, score and tier."""
    return star.restrict(
        score_population(materialize(score_inputs(star.unfiltered(), as_of)))
    )


def scored_features(star: Star, as_of: date) -> DataFrame:
    """Return the same rows as `scored_patients`, with the full feature set."""
    features = impute_csat(materialize(all_features(star.unfiltered(), as_of)))
    return star.restrict(score_population(features))


def score_population(
    materialized_df: DataFrame, cap: Column | None = None
) -> DataFrame:
    """Score all rows in two scans: one to compute global scaling statistics, one to apply them."""
    stats = materialized_df.agg(*scale_aggregates(cap)).first()
    return apply_scales(materialized_df, lambda name: F.lit(stats[name]).cast("double"))


def scale_aggregates(cap: Column | None = None) -> list[Column]:
    """Build aggregate expressions for the frequency cap and each signal's min and max.

    The exact `percentile` is safe to use for the cap because it buffers one entry per distinct
    value: N events yield fewer than sqrt(2N) + 1 distinct event counts for any number of patients.
    """
    if cap is None:
        cap = F.percentile("events_90d", FREQUENCY_CAP_QUANTILE)
    aggregates = [cap.alias("frequency_cap")]
    for name, signal in _raw_signals().items():
        aggregates += [
            F.min(signal).alias(f"min_{name}"),
            F.max(signal).alias(f"max_{name}"),
        ]
    return aggregates


def apply_scales(features: DataFrame, get_stat: Callable[[str], Column]) -> DataFrame:
    """Add the signals, score and tier. `get_stat` looks up a `scale_aggregates` result by name."""
    signals = _raw_signals()

    def min_max_scale(name: str, cap: Column | None = None) -> Column:
        operands = signals[name], get_stat(f"min_{name}"), get_stat(f"max_{name}")
        value, low, high = (
            operands if cap is None else (F.least(col, cap) for col in operands)
        )
        scaled_value = F.when(high > low, (value - low) / (high - low)).otherwise(0.0)
        return F.when(signals[name].isNotNull(), scaled_value)

    scaled_signals = {
        "recency": 1 - min_max_scale("idle_days", F.lit(IDLE_DAYS_CAP)),
        "frequency": min_max_scale("recent_events", get_stat("frequency_cap")),
        "depth": min_max_scale("active_days"),
        "breadth": min_max_scale("messages_and_labs"),
    }
    return with_score_and_tier(
        features.withColumns(
            {"frequency_cap": get_stat("frequency_cap"), **scaled_signals}
        )
    )


def with_score_and_tier(
    signals: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Add the engagement score and tier, computed from the scaled signal columns."""
    if not math.isclose(sum(weights.values()), 100) or min(weights.values()) < 0:
        raise ValueError(f"the weights {dict(weights)} do not share out 100 points")
    weighted_sum = sum(F.col(name) * weight for name, weight in weights.items())
    return (
        signals.withColumn("points", weighted_sum)
        .withColumn("engagement_score", round_half_even(F.col("points"), 1))
        .withColumn("engagement_tier", engagement_tier(F.col("engagement_score")))
        .drop("points")
    )


def all_tiers(spark: SparkSession) -> DataFrame:
    return literal_rows(
        spark, [(tier,) for tier in TIERS], schema_of(engagement_tier=TEXT)
    )


def tier_shares(scores: DataFrame) -> DataFrame:
    """Compute the tier distribution of any DataFrame with `engagement_tier`, excluding nulls."""
    tiered_df = scores.select("engagement_tier", F.lit(1).alias("patients")).dropna()
    return (
        totals(all_tiers(scores.sparkSession), tiered_df, by=["engagement_tier"])
        .select(
            tier_order(F.col("engagement_tier")).alias("tier_order"),
            "engagement_tier",
            "patients",
            F.sum("patients").over(Window.partitionBy()).alias("total_patients"),
        )
        .withColumn("share_pct", percent("patients", "total_patients", half_even=True))
        .orderBy("tier_order")
    )


def _raw_signals() -> dict[str, Column]:
    return {
        "idle_days": F.col("days_since_last_active"),
        "recent_events": F.col("events_90d"),
        "active_days": F.col("distinct_active_days_180d"),
        "messages_and_labs": F.col("messages_180d") + F.col("lab_views"),
    }
