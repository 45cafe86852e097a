"""BI measures for any grouping and filters, time intelligence, and row-level security."""

from wardlight.plans.measures.access import (
    department_lead_operations,
    department_lead_patients,
)
from wardlight.plans.measures.context import Context
from wardlight.plans.measures.evaluation import evaluate
from wardlight.plans.measures.library import MEASURES
from wardlight.plans.measures.over_time import GRAINS, TIME_MEASURES
from wardlight.plans.measures.pages import (
    measures_any_context,
    measures_campaigns,
    measures_engagement,
    measures_operations,
    measures_satisfaction,
    measures_scores,
    time_intelligence_any_context,
)
from wardlight.plans.measures.slices import (
    global_filter_cube,
    kpis_by_engagement_tier,
    participation_fixed_panel,
    usage_by_device_and_action,
)
from wardlight.plans.measures.time_intelligence import (
    date_hierarchy_rollup,
    mau_growth_by_department,
    rolling_three_month_activity,
    same_period_last_year,
    year_to_date_measures,
)

__all__ = [
    "GRAINS",
    "MEASURES",
    "TIME_MEASURES",
    "Context",
    "date_hierarchy_rollup",
    "department_lead_operations",
    "department_lead_patients",
    "evaluate",
    "global_filter_cube",
    "kpis_by_engagement_tier",
    "mau_growth_by_department",
    "measures_any_context",
    "measures_campaigns",
    "measures_engagement",
    "measures_operations",
    "measures_satisfaction",
    "measures_scores",
    "participation_fixed_panel",
    "rolling_three_month_activity",
    "same_period_last_year",
    "time_intelligence_any_context",
    "usage_by_device_and_action",
    "year_to_date_measures",
]
