"""Disengagement labels and the stratified train/holdout split."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.sampling import DEFAULT_SEED, draw
from wardlight.plans.scoring.features import recency_features
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.folders import materialize
from wardlight.sources.star import Source, open_star

INACTIVITY_DAYS = 60
HOLDOUT_SHARE = 0.25
LABEL = "disengaged"
TRAIN, HOLDOUT = "train", "holdout"


def disengagement_labels(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    silence_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Label patients enrolled for at least `silence_days`: 1 if inactive that long, else 0."""
    patients = label_patients(
        recency_features(open_star(spark, source), as_of), silence_days
    )
    return patients.select("patient_id", "tenure_days", "days_since_last_active", LABEL)


def risk_stratified_split(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each eligible patient's label and the split assignment used by the risk models."""
    labels = disengagement_labels(spark, source, as_of).select("patient_id", LABEL)
    return with_split(materialize(labels), seed)


def label_patients(
    features: DataFrame, silence_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Filter to patients with at least `silence_days` of tenure and add the label."""
    is_inactive = F.col("days_since_last_active") >= silence_days
    eligible_df = features.filter(F.col("tenure_days") >= silence_days)
    return eligible_df.withColumn(LABEL, is_inactive.cast("int"))


def with_split(materialized_df: DataFrame, seed: int) -> DataFrame:
    """Add `split`, holding out a random 25% of each class, rounded to the nearest patient."""

    def compute_holdout_size(patients: Column) -> Column:
        return F.round(patients * HOLDOUT_SHARE)

    flagged_df = draw(materialized_df, LABEL, "patient_id", compute_holdout_size, seed)
    split = F.when(F.col("drawn"), HOLDOUT).otherwise(TRAIN)
    return flagged_df.select(*materialized_df.columns, split.alias("split"))


def training_size(patients: int) -> int:
    """Return the number of training rows `with_split` produces for a class of the given size."""
    return patients - math.floor(patients * HOLDOUT_SHARE + 0.5)
