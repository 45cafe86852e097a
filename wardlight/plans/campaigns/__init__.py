"""Outreach campaign reports: targeting, reach and impact."""

from wardlight.plans.campaigns.audience import (
    campaign_audience,
    campaign_audience_coverage,
    campaign_audience_sample,
)
from wardlight.plans.campaigns.goals import campaign_goal_attainment

__all__ = [
    "campaign_audience",
    "campaign_audience_coverage",
    "campaign_audience_sample",
    "campaign_goal_attainment",
]
