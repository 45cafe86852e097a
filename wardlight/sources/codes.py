"""Coded values used by the source systems."""

IN_PERSON = "In-Person Visit"
TELEHEALTH = "Telehealth"
ENCOUNTER_TYPES = (IN_PERSON, TELEHEALTH, "Lab Work", "Portal Message")

NO_SHOW = "No-Show"
ENCOUNTER_STATUSES = ("Completed", NO_SHOW, "Cancelled")

MESSAGE_SENT = "message_sent"
LAB_RESULT_VIEWED = "lab_result_viewed"
EVENT_TYPES = (
    "login",
    MESSAGE_SENT,
    "appointment_scheduled",
    LAB_RESULT_VIEWED,
    "prescription_refill",
    "survey_completed",
    "education_content_viewed",
    "billing_viewed",
)

# Satisfaction survey score ranges (inclusive) and NPS thresholds.
NPS_SCALE = (0, 10)
CSAT_SCALE = (1, 5)
LOWEST_PROMOTER_SCORE = 9
HIGHEST_DETRACTOR_SCORE = 6
