"""Per-patient features, engagement scores and tiers, and score statistics."""

from wardlight.plans.scoring.features import patient_features
from wardlight.plans.scoring.history import tier_history_backfill
from wardlight.plans.scoring.score import (
    engagement_score_components,
    engagement_scores,
    engagement_scores_approx,
    tier_distribution,
)
from wardlight.plans.scoring.telehealth import (
    telehealth_score_boxplot,
    telehealth_score_outliers,
    telehealth_test_by_stratum,
    telehealth_welch_test,
)

__all__ = [
    "engagement_score_components",
    "engagement_scores",
    "engagement_scores_approx",
    "patient_features",
    "telehealth_score_boxplot",
    "telehealth_score_outliers",
    "telehealth_test_by_stratum",
    "telehealth_welch_test",
    "tier_distribution",
    "tier_history_backfill",
]
