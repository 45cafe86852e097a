"""Datasets for the executive dashboard: tiles, charts and the combined dashboard document.

All are derived from KPI reports, whose size scales with the number of months, departments or
campaigns rather than the number of patients or events.
"""

from wardlight.plans.dashboard.charts import (
    dashboard_campaign_chart,
    dashboard_cohort_heatmap,
    dashboard_department_chart,
    dashboard_department_heatmap,
    dashboard_trend_series,
)
from wardlight.plans.dashboard.tiles import dashboard_indicators, dashboard_tiles

__all__ = [
    "dashboard_campaign_chart",
    "dashboard_cohort_heatmap",
    "dashboard_department_chart",
    "dashboard_department_heatmap",
    "dashboard_indicators",
    "dashboard_tiles",
    "dashboard_trend_series",
]
