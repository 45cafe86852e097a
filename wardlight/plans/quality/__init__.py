"""Data quality reports that validate the star schema's otherwise unenforced constraints."""

from wardlight.plans.quality.constraints import (
    dq_domain_violations,
    dq_duplicate_keys,
    dq_null_profile,
    dq_orphan_references,
)
from wardlight.plans.quality.coverage import calendar_daily_coverage, dq_off_calendar
from wardlight.plans.quality.reconciliation import kpi_reconciliation
from wardlight.plans.quality.rules import dq_cross_table_rules

__all__ = [
    "calendar_daily_coverage",
    "dq_cross_table_rules",
    "dq_domain_violations",
    "dq_duplicate_keys",
    "dq_null_profile",
    "dq_off_calendar",
    "dq_orphan_references",
    "kpi_reconciliation",
]
