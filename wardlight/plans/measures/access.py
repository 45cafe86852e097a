"""Row-level security: department leads see only the departments granted to them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.metrics import NO_SHOW_RATE
from wardlight.functions.periods import year_month
from wardlight.operators.joins import broadcast_if_small, semi_join_dimension
from wardlight.operators.tallies import totals
from wardlight.plans.kpis.operations import department_visits
from wardlight.plans.measures.context import Context
from wardlight.plans.scoring.score import scored_patients
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR, Calendar
from wardlight.sources.schemas import DEPARTMENT_LEADS, DEPARTMENTS, ENCOUNTERS
from wardlight.sources.star import Source, Star, open_star


def department_grants(star: Star, user: str | None = None) -> DataFrame:
    """Return access grants for known departments, optionally filtered to one user.

    User principals are compared and returned in lowercase.
    """
    grants = (
        star.read(DEPARTMENT_LEADS)
        .dropna()
        .join(star.read(DEPARTMENTS), "department_id", "left_semi")
        .select(_lower_case("user_principal").alias("user_principal"), "department_id")
        .distinct()
    )
    if user is None:
        return grants
    return grants.filter(F.col("user_principal") == _lower_case(F.lit(user)))


def apply_row_level_security(star: Star, user: str, context: Context) -> Context:
    """Restrict the context to the user's departments. The filter propagates to every measure."""
    department_ids = (
        department_grants(star, user).agg(F.collect_set("department_id")).first()[0]
    )
    return context.narrowed(f"{DEPARTMENTS.name}.{DEPARTMENTS.key}", department_ids)


def department_lead_operations(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = DEFAULT_CALENDAR,
    user: str | None = None,
) -> DataFrame:
    """Return monthly operational metrics per lead, aggregated across their departments."""
    star = open_star(spark, source)
    grants = department_grants(star, user)
    visits = (
        department_visits(star, calendar)
        .join(grants, "department_id")
        .drop("department_id")
        .withColumn("departments", F.lit(1))
    )
    patient_counts = _visible_patient_counts(star, calendar, grants)
    return totals(visits, patient_counts, by=["user_principal", "month_start"]).select(
        "user_principal",
        year_month(),
        "departments",
        "patients",
        "total_encounters",
        "in_person_visits",
        "telehealth_visits",
        "no_shows",
        NO_SHOW_RATE.exact().alias("no_show_rate"),
    )


def department_lead_patients(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    user: str | None = None,
) -> DataFrame:
    """Return the scored patients each lead can access. Scores do not depend on the user."""
    star = open_star(spark, source)
    grants = department_grants(star, user).withColumnRenamed(
        "department_id", "primary_department_id"
    )
    return (
        scored_patients(star, as_of)
        .join(broadcast_if_small(grants), "primary_department_id")
        .select(
            "user_principal",
            "patient_id",
            "primary_department_id",
            "engagement_score",
            "engagement_tier",
        )
    )


def _lower_case(column: Column | str) -> Column:
    """Lowercase using Unicode rules. Without a collation, `lower` would use the JVM's locale."""
    return F.collate(F.lower(F.collate(column, "UNICODE")), "UTF8_BINARY")


def _visible_patient_counts(
    star: Star, calendar: Calendar, grants: DataFrame
) -> DataFrame:
    """Return partial `patients` counts that sum to the distinct count per user and month.

    Patients who visited the same set of departments are visible to the same users.
    Pre-aggregating by department set avoids fanning out patient rows per user in the join.
    """
    encounters = star.fact(ENCOUNTERS, calendar).dropna(subset=["patient_id"])
    return (
        semi_join_dimension(encounters, star.read(DEPARTMENTS), "department_id")
        .groupBy("month_start", "patient_id")
        .agg(F.sort_array(F.collect_set("department_id")).alias("visited"))
        .groupBy("month_start", "visited")
        .agg(F.count("*").alias("patients"))
        .withColumn("department_id", F.explode("visited"))
        .join(grants, "department_id")
        .drop("department_id")
        .distinct()
        .drop("visited")
    )
