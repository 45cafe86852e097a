"""Star schema definitions: tables, column types, keys and relationships."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; facts also have a date column."""

    name: str
    schema: StructType
    date_column: str | None = None
    not_null: tuple[str, ...] = ()
    added_on_arrival: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def sent_columns(self) -> list[str]:
        """The columns provided by source systems, excluding those added at ingestion."""
        return [name for name in self.columns if name not in self.added_on_arrival]

    @property
    def key(self) -> str:
        return self.columns[0]


@dataclass(frozen=True)
class ForeignKey:
    """A nullable column of `child` that references the primary key of `parent`."""

    child: Table
    column: str
    parent: Table


DEPARTMENTS = Table(
    "dim_departments",
    schema_of(department_id=TEXT, department_name=TEXT, region_hub=TEXT),
    not_null=("department_name",),
)
PROVIDERS = Table(
    "dim_providers",
    schema_of(
        provider_id=TEXT,
        provider_name=TEXT,
        department_id=TEXT,
        region=TEXT,
        telehealth_enabled=BOOLEAN,
    ),
    not_null=("provider_name",),
)
PATIENTS = Table(
    "dim_patients",
    schema_of(
        patient_id=TEXT,
        age=INT,
        gender=TEXT,
        region=TEXT,
        insurance_type=TEXT,
        primary_department_id=TEXT,
        chronic_condition_flag=INT,
        patient_since=DATE,
        portal_enrolled=BOOLEAN,
        portal_signup_date=DATE,
        preferred_device=TEXT,
    ),
)
CAMPAIGNS = Table(
    "dim_campaigns",
    schema_of(
        campaign_id=TEXT,
        campaign_name=TEXT,
        start_date=DATE,
        end_date=DATE,
        target_segment=TEXT,
        target_department_id=TEXT,
        channel=TEXT,
    ),
    not_null=("campaign_name",),
)
DATES = Table(
    "dim_date",
    schema_of(
        date_key=DATE,
        year=INT,
        month=INT,
        month_name=TEXT,
        year_month=TEXT,
        quarter=TEXT,
        day_of_week=TEXT,
        is_weekend=BOOLEAN,
    ),
)

EVENTS = Table(
    "fact_portal_engagement",
    schema_of(
        event_id=TEXT,
        patient_id=TEXT,
        event_date=DATE,
        event_type=TEXT,
        session_duration_sec=INT,
        device_type=TEXT,
        received_at=TIMESTAMP,
    ),
    date_column="event_date",
    added_on_arrival=("received_at",),
)
ENCOUNTERS = Table(
    "fact_encounters",
    schema_of(
        encounter_id=TEXT,
        patient_id=TEXT,
        provider_id=TEXT,
        department_id=TEXT,
        encounter_date=DATE,
        encounter_type=TEXT,
        status=TEXT,
    ),
    date_column="encounter_date",
)
SURVEYS = Table(
    "fact_satisfaction_surveys",
    schema_of(
        survey_id=TEXT,
        patient_id=TEXT,
        survey_date=DATE,
        nps_score=ShortType(),
        csat_score=DecimalType(2, 1),
    ),
    date_column="survey_date",
)
RESPONSES = Table(
    "fact_campaign_responses",
    schema_of(
        response_id=TEXT,
        campaign_id=TEXT,
        patient_id=TEXT,
        response_date=DATE,
        engaged_flag=BOOLEAN,
    ),
    date_column="response_date",
)

SCORES = Table(
    "patient_engagement_scores",
    schema_of(
        patient_id=TEXT,
        age=INT,
        region=TEXT,
        insurance_type=TEXT,
        chronic_condition_flag=INT,
        tenure_days=INT,
        events_180d=LONG,
        events_90d=LONG,
        avg_session_sec=DOUBLE,
        distinct_active_days_180d=LONG,
        messages_180d=LONG,
        lab_views=LONG,
        telehealth_visits=LONG,
        no_shows=LONG,
        avg_csat=DOUBLE,
        days_since_last_active=INT,
        engagement_score=DOUBLE,
        engagement_tier=TEXT,
    ),
)
DEPARTMENT_LEADS = Table(
    "department_leads", schema_of(user_principal=TEXT, department_id=TEXT)
)
CAMPAIGN_GOALS = Table(
    "campaign_goals",
    schema_of(
        goal_id=LONG,
        campaign_id=TEXT,
        set_at=TIMESTAMP,
        target_engagement_rate_pct=DecimalType(4, 1),
        target_lift=DecimalType(4, 2),
    ),
)
LANDED_LINES = Table(
    "landed_csv_lines",
    schema_of(
        line_id=LONG,
        file_name=TEXT,
        target_table=TEXT,
        landed_at=TIMESTAMP,
        line_no=INT,
        line_text=TEXT,
    ),
)

DIMENSIONS = (DEPARTMENTS, PROVIDERS, PATIENTS, CAMPAIGNS)
FACTS = (EVENTS, ENCOUNTERS, SURVEYS, RESPONSES)
SOURCE_TABLES = DIMENSIONS + FACTS
WAREHOUSE_TABLES = (*SOURCE_TABLES, DATES)

FOREIGN_KEYS = (
    ForeignKey(PROVIDERS, "department_id", DEPARTMENTS),
    ForeignKey(PATIENTS, "primary_department_id", DEPARTMENTS),
    ForeignKey(CAMPAIGNS, "target_department_id", DEPARTMENTS),
    ForeignKey(EVENTS, "patient_id", PATIENTS),
    ForeignKey(ENCOUNTERS, "patient_id", PATIENTS),
    ForeignKey(ENCOUNTERS, "provider_id", PROVIDERS),
    ForeignKey(ENCOUNTERS, "department_id", DEPARTMENTS),
    ForeignKey(SURVEYS, "patient_id", PATIENTS),
    ForeignKey(RESPONSES, "campaign_id", CAMPAIGNS),
    ForeignKey(RESPONSES, "patient_id", PATIENTS),
)
