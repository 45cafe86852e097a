"""Row factories for test tables. Dates can be passed as ISO strings."""

from datetime import date, timedelta

from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.schemas import Table

Day = str | date | None


def days_ago(days: int) -> date:
    return DEFAULT_AS_OF - timedelta(days)


def department(department_id: str, name: str) -> dict:
    return {"department_id": department_id, "department_name": name}


def campaign(campaign_id: str, **more: object) -> dict:
    return {"campaign_id": campaign_id, "campaign_name": campaign_id, **more}


def patient(patient_id: str, **more: object) -> dict:
    return {"patient_id": patient_id, **more}


def enrolled(patient_id: str, signup: Day = "2024-01-01", **more: object) -> dict:
    return patient(patient_id, portal_enrolled=True, portal_signup_date=signup, **more)


def event(patient_id: str | None, day: Day, **more: object) -> dict:
    defaults = {"event_type": "login", "received_at": f"{day or DEFAULT_AS_OF} 12:00"}
    return {"patient_id": patient_id, "event_date": day, **defaults, **more}


def encounter(
    department_id: str | None, day: Day, encounter_type: str | None, **more: object
) -> dict:
    return {
        "department_id": department_id,
        "encounter_date": day,
        "encounter_type": encounter_type,
        **more,
    }


def survey_response(
    day: Day, nps: int | None, csat: str | None = None, **more: object
) -> dict:
    return {"survey_date": day, "nps_score": nps, "csat_score": csat, **more}


def campaign_touch(
    campaign_id: str | None, patient_id: str | None, day: Day, **more: object
) -> dict:
    return {
        "campaign_id": campaign_id,
        "patient_id": patient_id,
        "response_date": day,
        **more,
    }


def landed_file(table: Table, day_of_month: int, *lines: str) -> list[dict]:
    """Build the header and data rows for a CSV file landed on the given day of July 2026."""
    return [
        {
            "line_id": 100 * day_of_month + line_no,
            "file_name": f"{table.name}-{day_of_month}.csv",
            "target_table": table.name,
            "landed_at": f"2026-07-{day_of_month:02}",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([",".join(table.sent_columns), *lines], start=1)
    ]
