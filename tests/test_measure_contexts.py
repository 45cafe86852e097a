"""Test random groupings and filters against reference SQL joining each fact to its dimensions."""

from random import Random

import pytest

from tests.support import SQL, assert_matches_sql
from wardlight.plans.measures import Context, evaluate
from wardlight.plans.scoring import engagement_scores
from wardlight.sources.schemas import ENCOUNTERS, EVENTS, RESPONSES

# Dimension columns available to every fact table, mapped to their allowed filter values.
SHARED_COLUMNS = {
    "dim_date.quarter": ["2024-Q4", "2026-Q3"],
    "dim_date.month_name": ["May", "June", "August"],
    "dim_date.day_of_week": ["Monday", "Sunday"],
    "dim_departments.department_name": ["Heart", None],
    "dim_patients.region": ["Coastal", "", None],
    "patient_engagement_scores.engagement_tier": ["High", "Low"],
}
FACT_SPECIFIC_COLUMNS = {
    EVENTS: {"fact_portal_engagement.device_type": ["Phone", None]},
    ENCOUNTERS: {"dim_providers.region": ["Coastal", None]},
    RESPONSES: {"dim_campaigns.channel": ["Text", None]},
}
FACT_SPECIFIC_JOINS = {
    EVENTS: "",
    ENCOUNTERS: "LEFT JOIN dim_providers USING (provider_id)",
    RESPONSES: "LEFT JOIN dim_campaigns USING (campaign_id)",
}
MEASURES = {
    EVENTS: {
        "active_patients": "count(DISTINCT patient_id)",
        "avg_session_sec": "avg(session_duration_sec)",
    },
    ENCOUNTERS: {"no_shows": "count(*) FILTER (status = 'No-Show')"},
    RESPONSES: {"engagement_rate": "avg(coalesce(engaged_flag, false)::INT)"},
}


@pytest.fixture(scope="module")
def scores(spark, awkward_tables):
    return engagement_scores(spark, awkward_tables)


def build_reference_sql(fact, context):
    uses_date_dim = any(
        name.startswith("dim_date") for name in (*context.by.values(), *context.filters)
    )
    department_key = (
        f"{fact.name}.department_id" if fact is ENCOUNTERS else "primary_department_id"
    )
    select_exprs = (
        f"{expr} AS {alias}" for alias, expr in (context.by | MEASURES[fact]).items()
    )
    conditions = (
        f"AND coalesce({column}, 'None') IN {[str(value) for value in allowed_values]}"
        for column, allowed_values in context.filters.items()
    )
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (SELECT DISTINCT * FROM {fact.name}) AS {fact.name}
        {"INNER" if uses_date_dim else "LEFT"} JOIN ({SQL["calendar_days"]}) AS dim_date
            ON date_key = {fact.date_column}
        LEFT JOIN dim_patients USING (patient_id)
        LEFT JOIN ({SQL["engagement_scores"]}) AS patient_engagement_scores USING (patient_id)
        LEFT JOIN dim_departments ON dim_departments.department_id = {department_key}
        {FACT_SPECIFIC_JOINS[fact]}
        WHERE true {" ".join(conditions)}
        GROUP BY ALL"""


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("fact", MEASURES, ids=lambda fact: fact.name)
def test_random_context_matches_reference_sql(
    spark, awkward_tables, scores, fact, seed
):
    rng = Random(f"{fact.name} {seed}")
    columns = SHARED_COLUMNS | FACT_SPECIFIC_COLUMNS[fact]
    group_columns = rng.sample(list(columns), seed % 4)
    context = Context(
        by={f"group_{i}": column for i, column in enumerate(group_columns)},
        filters=dict(rng.sample(list(columns.items()), seed % 3)),
    )
    result_df = evaluate(
        spark, awkward_tables, list(MEASURES[fact]), context, scores=scores
    )
    assert_matches_sql(result_df, awkward_tables, build_reference_sql(fact, context))
