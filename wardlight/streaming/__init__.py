"""Structured Streaming jobs that incrementally update tables as data arrives.

Each `start_*` function takes streaming DataFrames and an output directory for its tables and
checkpoints, and resumes from those checkpoints on restart.
"""

from wardlight.streaming.activity import start_daily_activity, start_monthly_activity
from wardlight.streaming.campaign_lift import start_campaign_lift
from wardlight.streaming.feeds import read_feed
from wardlight.streaming.ingest import start_event_ingest
from wardlight.streaming.kpis import (
    start_department_operations,
    start_executive_summary,
)
from wardlight.streaming.recency import start_patient_recency
from wardlight.streaming.runtime import LiveJob

__all__ = [
    "LiveJob",
    "read_feed",
    "start_campaign_lift",
    "start_daily_activity",
    "start_department_operations",
    "start_event_ingest",
    "start_executive_summary",
    "start_monthly_activity",
    "start_patient_recency",
]
