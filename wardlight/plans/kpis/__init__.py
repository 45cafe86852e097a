"""Monthly KPI reports for leadership dashboards."""

from wardlight.plans.kpis.filters import Filtered, PatientFilter

__all__ = [
    "Filtered",
    "PatientFilter",
]
