"""Batch jobs that write tables, extracts and documents.

Each job writes named tables under its `output` folder. If an optional `output` is omitted, the job
writes to a new folder under `spark.checkpoint.dir`, for callers that only need the return value.
"""

from wardlight.jobs.analytics import analytics_report_publish, reengagement_list
from wardlight.jobs.dashboard import dashboard_document_publish
from wardlight.jobs.extracts import engagement_scores_publish, kpi_extracts_publish
from wardlight.jobs.filtered_reports import filtered_reports_publish
from wardlight.jobs.incremental import incremental_month_refresh, scores_refresh_upsert
from wardlight.jobs.refresh import full_refresh
from wardlight.jobs.saved_model import (
    risk_model_score,
    risk_model_train,
    risk_saved_model_scoring,
)
from wardlight.jobs.sketches import active_patients_approx_rollup
from wardlight.jobs.validation import encounters_validated_load
from wardlight.jobs.warehouse import load_warehouse

__all__ = [
    "active_patients_approx_rollup",
    "analytics_report_publish",
    "dashboard_document_publish",
    "encounters_validated_load",
    "engagement_scores_publish",
    "filtered_reports_publish",
    "full_refresh",
    "incremental_month_refresh",
    "kpi_extracts_publish",
    "load_warehouse",
    "reengagement_list",
    "risk_model_score",
    "risk_model_train",
    "risk_saved_model_scoring",
    "scores_refresh_upsert",
]
