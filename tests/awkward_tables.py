"""Small synthetic tables with a high rate of edge cases.

Values are sampled from short lists to cover combinations of nulls, orphaned foreign keys, ties,
same-day duplicates and window boundary dates. Each fact table is skewed so that one patient
accounts for a third of its rows.
"""

from datetime import date, datetime, timedelta
from random import Random

from wardlight.sources import codes
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR
from wardlight.sources.schemas import (
    CAMPAIGN_GOALS,
    CAMPAIGNS,
    DEPARTMENT_LEADS,
    DEPARTMENTS,
    ENCOUNTERS,
    EVENTS,
    LANDED_LINES,
    PATIENTS,
    PROVIDERS,
    RESPONSES,
    SURVEYS,
    Table,
)

_ROW_COUNTS = {
    DEPARTMENTS: 5,
    PROVIDERS: 8,
    PATIENTS: 90,
    CAMPAIGNS: 12,
    EVENTS: 2500,
    ENCOUNTERS: 900,
    SURVEYS: 150,
    RESPONSES: 500,
}
_BOUNDARY_DATES = [
    *(
        DEFAULT_AS_OF - timedelta(days)
        for days in (-1, 0, 30, 31, 59, 60, 61, 90, 91, 180, 181)
    ),
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2099, 12, 31),
    None,
]
_NAMES = [
    "Heart",
    "Heart",
    'Ear, "Nose" \\ Throat',
    " Pédiatrie ",
    "two\nlines",
    "～",
    "\U0001f3e5",
]
_MALFORMED_FIELDS = [
    "",
    " ",
    "2026-02-30",
    "1899-12-31",
    "2026-1-5",
    "+5",
    "1.0",
    "2147483648",
    "yes",
]


def _ids(table: Table) -> list[str]:
    return [f"{table.key[:3]}{i}" for i in range(_ROW_COUNTS[table])]


def _foreign_key_values(table: Table) -> list[str | None]:
    return [*_ids(table), _ids(table)[1].upper(), None]


_VALUES_BY_COLUMN = {
    "age": [None, -1, 30, 64, 65, 126],
    "campaign_id": _foreign_key_values(CAMPAIGNS)[2:],
    "campaign_name": _NAMES,
    "channel": ["Text", "Letter", None],
    "chronic_condition_flag": [0, 1, 1, None],
    "csat_score": ["0.0", "1.0", "3.3", "4.2", "5.0", "9.9", None],
    "department_id": _foreign_key_values(DEPARTMENTS),
    "department_name": _NAMES,
    "device_type": ["Phone", "phone", "", "  ", "x" * 2000, None],
    "encounter_type": [*codes.ENCOUNTER_TYPES, codes.IN_PERSON, "telehealth", None],
    "engaged_flag": [True, False, None],
    "event_type": [*codes.EVENT_TYPES, "LOGIN", " message_sent", "", None],
    "gender": ["F", "M", "", None],
    "insurance_type": [
        "Commercial",
        "Medicare",
        "Medicaid",
        "Medicaid ",
        "Uninsured",
        None,
    ],
    "nps_score": [-1, 0, 6, 7, 8, 9, 10, 99, None],
    "patient_id": [*_foreign_key_values(PATIENTS)[10:], *_ids(PATIENTS)[:1] * 41],
    "portal_enrolled": [True, True, True, True, False, None],
    "preferred_device": ["Phone", None],
    "primary_department_id": _foreign_key_values(DEPARTMENTS)[1:],
    "provider_id": _foreign_key_values(PROVIDERS),
    "provider_name": _NAMES,
    "region": ["Coastal", "Coastal", "coastal", "Valley", "Highland", "", None],
    "region_hub": ["Coastal", None],
    "session_duration_sec": [-1, 0, 15, 16, 301, 86400, 2**31 - 1, None],
    "set_at": ["2026-01-01", "2026-01-02"],
    "status": [*codes.ENCOUNTER_STATUSES, "no-show", None],
    "target_department_id": [None, None, None, *_foreign_key_values(DEPARTMENTS)],
    "target_engagement_rate_pct": ["0.0", "30.0", "50.0", "120.0", None],
    "target_lift": ["-0.50", "0.00", "0.25", None],
    "target_segment": [
        "All",
        "Chronic Condition",
        "65+",
        "Medicaid/Uninsured",
        "65+ ",
        None,
    ],
    "telehealth_enabled": [True, False, None],
}


def generate_edge_case_rows(seed: int = 7) -> dict[Table, list[dict]]:
    rng = Random(seed)
    rows = {
        table: [_random_row(rng, table, key) for key in _ids(table)]
        for table in _ROW_COUNTS
    }
    for fact_table in (EVENTS, ENCOUNTERS, SURVEYS, RESPONSES):
        rows[fact_table] += (
            rng.sample(rows[fact_table], 40) + rows[fact_table][:1] * 100
        )
        rng.shuffle(rows[fact_table])
    users = ["ann@ward.test", "Ann@Ward.test", " bo@ward.test", "ÉLI@ward.test", None]
    rows[DEPARTMENT_LEADS] = [
        {
            "user_principal": rng.choice(users),
            "department_id": _random_value(rng, "department_id"),
        }
        for _ in range(20)
    ]
    rows[LANDED_LINES] = _generate_landed_lines(rng, rows)
    rows[CAMPAIGN_GOALS] = [_random_row(rng, CAMPAIGN_GOALS, key) for key in range(24)]
    return rows


def _random_row(rng: Random, table: Table, key: str | int) -> dict:
    row = {table.key: key} | {
        name: _random_value(rng, name) for name in table.sent_columns[1:]
    }
    if table is EVENTS:
        event_date = row["event_date"] or DEFAULT_AS_OF
        delay = timedelta(
            days=rng.choice([-1, 1, 1, 8, 120]), seconds=rng.choice([-1, 0])
        )
        row["received_at"] = datetime.fromordinal(event_date.toordinal()) + delay
    return row


def _random_value(rng: Random, column: str) -> object:
    """Return a random value for the column. Columns not in `_VALUES_BY_COLUMN` are dates."""
    if column in _VALUES_BY_COLUMN:
        return rng.choice(_VALUES_BY_COLUMN[column])
    if rng.random() < 0.1:
        return rng.choice(_BOUNDARY_DATES)
    day = DEFAULT_CALENDAR.start + timedelta(rng.randrange(-40, 970, 5))
    return None if (day.year, day.month) == (2025, 2) else day


def _generate_landed_lines(
    rng: Random, rows_by_table: dict[Table, list[dict]]
) -> list[dict]:
    """Generate lines for four files per table. Two share a `landed_at`; the last is a resend."""
    lines = []
    for table in (EVENTS, ENCOUNTERS, PATIENTS):
        header = ",".join(table.sent_columns)
        bodies = [
            [_random_csv_line(rng, table, rows_by_table[table]) for _ in range(60)]
            for _ in range(3)
        ]
        headers = [header, f"\N{BYTE ORDER MARK}{header}", header.upper(), header]
        files = zip(headers, [*bodies, bodies[0]], (9, 2, 2, 16), strict=True)
        for file_index, (header_line, body, day) in enumerate(files):
            lines += [
                {
                    "file_name": f"site{file_index}/{table.name}.csv",
                    "target_table": table.name,
                    "landed_at": datetime(2026, 7, day),
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in enumerate([header_line, *body], start=1)
            ]
    lines.append(lines[1] | {"target_table": "dim_wards"})
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _random_csv_line(rng: Random, table: Table, existing_rows: list[dict]) -> str:
    """Return an unchanged, updated or new row as a CSV line, sometimes deliberately malformed."""
    existing_row = rng.choice(existing_rows[:30])
    keys = existing_row[table.key], f"new{rng.randrange(25)}"
    row = rng.choice([existing_row, *(_random_row(rng, table, key) for key in keys)])
    fields = [
        "" if row[name] is None else str(row[name]) for name in table.sent_columns
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    line = rng.choice([",", " , "]).join(fields)
    return rng.choice([line] * 12 + ["", f'{line},"a,b"', ",".join(table.sent_columns)])
