"""Expressions that bucket scores and rates into labeled bands for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement tiers in display order, mapped to their inclusive upper score bounds.
TIER_UPPER_BOUNDS = {"Inactive": 25, "Low": 50, "Medium": 75, "High": 100}
TIERS = tuple(TIER_UPPER_BOUNDS)


def engagement_tier(score: Column) -> Column:
    """Return the tier for a 0-100 score, or null if the score is null."""
    return F.coalesce(
        *(F.when(score <= bound, tier) for tier, bound in TIER_UPPER_BOUNDS.items())
    )


def tier_order(tier: Column) -> Column:
    """Return the tier's sort order from 1 (lowest) to 4 (highest), or null if the tier is null."""
    return F.array_position(F.lit(list(TIERS)), tier).cast("int")


def nps_category(nps: Column) -> Column:
    """Return the status label for a Net Promoter Score. Null maps to "Needs Attention"."""
    return (
        F.when(nps >= 30, "Strong")
        .when(nps >= 0, "Improving")
        .otherwise("Needs Attention")
    )


def adoption_band(adoption_pct: Column) -> Column:
    """Return the band for a telehealth adoption percentage. Null maps to "Low Adoption"."""
    return (
        F.when(adoption_pct >= 40, "High Adoption")
        .when(adoption_pct >= 25, "Moderate Adoption")
        .otherwise("Low Adoption")
    )


def lift_direction(lift: Column) -> Column:
    return F.when(lift > 0, "Positive Lift").otherwise("No Lift / Negative")
