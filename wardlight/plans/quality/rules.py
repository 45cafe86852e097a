"""Business rule checks for the KPIs' assumptions about enrolment, visits and campaign dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import look_up
from wardlight.operators.tallies import union_by_name
from wardlight.sources.codes import IN_PERSON, NO_SHOW, TELEHEALTH
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    CAMPAIGNS,
    ENCOUNTERS,
    EVENTS,
    PATIENTS,
    PROVIDERS,
    RESPONSES,
    TEXT,
    Table,
    schema_of,
)
from wardlight.sources.star import Source, Star, open_star

# Violation predicates per table, evaluated after any dimension join. A null result passes.
RULES = {
    PATIENTS: {
        "enrolled_without_signup": "portal_enrolled AND portal_signup_date IS NULL",
        "signup_before_care": "portal_signup_date < patient_since",
    },
    EVENTS: {
        "event_not_enrolled": "NOT portal_enrolled",
        "event_before_signup": "event_date < portal_signup_date",
    },
    ENCOUNTERS: {
        "no_show_not_in_person": f"status = '{NO_SHOW}' AND encounter_type <> '{IN_PERSON}'",
        "telehealth_not_enabled": f"encounter_type = '{TELEHEALTH}' AND NOT telehealth_enabled",
    },
    RESPONSES: {
        "response_outside_campaign": "response_date < start_date OR response_date > end_date",
    },
}
_DIMENSION_COLUMNS = {
    EVENTS: (PATIENTS, ["portal_enrolled", "portal_signup_date"]),
    ENCOUNTERS: (PROVIDERS, ["telehealth_enabled"]),
    RESPONSES: (CAMPAIGNS, ["start_date", "end_date"]),
}


def dq_cross_table_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Report each rule's distinct violation and patient counts, and its lowest violating key.

    Deduplication is applied only to the violating rows.
    """
    star = open_star(spark, source)
    violations = star.without_copies(
        union_by_name(_find_violations(star, table) for table in RULES)
    )
    rule_names = [(name,) for rules in RULES.values() for name in rules]
    return (
        union_by_name(
            [literal_rows(spark, rule_names, schema_of(rule_name=TEXT)), violations]
        )
        .groupBy("rule_name")
        .agg(
            F.count("row_key").alias("violations"),
            F.count_distinct("patient_id").alias("patients"),
            F.min("row_key").alias("first_id"),
        )
    )


def _find_violations(star: Star, table: Table) -> DataFrame:
    df = star.read(table)
    if table in _DIMENSION_COLUMNS:
        parent, columns = _DIMENSION_COLUMNS[table]
        df = look_up(df, star.read(parent).select(parent.key, *columns), [parent.key])
    violated_rules = F.array(
        *(F.when(F.expr(rule), name) for name, rule in RULES[table].items())
    )
    return df.select(
        F.explode(violated_rules).alias("rule_name"),
        "patient_id",
        F.col(table.key).alias("row_key"),
    ).dropna(subset=["rule_name"])
