"""Patient-engagement analytics on Apache Spark."""

from wardlight.session import build_session
from wardlight.sources.calendar import Calendar
from wardlight.sources.views import register_views

__all__ = ["Calendar", "build_session", "register_views"]
