"""The patients that each campaign targets.

A campaign's *target* is a segment plus an optional department. A patient matches at most eight
targets, so enumerating them turns audience matching into an equi-join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.ratios import ratio
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.sampling import DEFAULT_SEED, draw
from wardlight.operators.tallies import totals
from wardlight.sources.schemas import CAMPAIGNS, PATIENTS, RESPONSES
from wardlight.sources.star import Source, Star, open_star

# SQL predicates for the segments that filter an audience. Any other segment matches all patients.
SEGMENT_RULES = {
    "Chronic Condition": "chronic_condition_flag = 1",
    "65+": "age >= 65",
    "Medicaid/Uninsured": "insurance_type IN ('Medicaid', 'Uninsured')",
}
ALL_SEGMENT = "All"

# Minimum and maximum contact list size, as a percentage of the audience.
CONTACT_LIST_PERCENT = (35, 65)


def campaign_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each campaign with every patient who matches both its segment and its department."""
    star = open_star(spark, source)
    patient_targets = star.read(PATIENTS).select(
        "patient_id", F.explode(_patient_targets()).alias("target")
    )
    campaigns = broadcast_if_small(_campaign_targets(star))
    return patient_targets.join(campaigns, "target").select("campaign_id", "patient_id")


def campaign_audience_sample(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each campaign's contact list: a reproducible random sample of 35-65% of its audience."""

    def get_sample_size(audience_size: Column) -> Column:
        min_size, max_size = (
            F.floor(audience_size * pct / 100) for pct in CONTACT_LIST_PERCENT
        )
        offset = F.pmod(F.xxhash64(F.lit(seed), "campaign_id"), max_size - min_size + 1)
        return F.greatest(min_size + offset, F.lit(1))

    return (
        draw(
            campaign_audience(spark, source),
            "campaign_id",
            "patient_id",
            get_sample_size,
            seed,
        )
        .filter("drawn")
        .select(
            "campaign_id",
            "patient_id",
            F.col("group_size").alias("audience_size"),
            "sample_size",
        )
    )


def campaign_audience_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's reach and engagement within its audience, and its reach outside it.

    Audience sizes are aggregated per target, without building the full campaign-patient list.
    """
    star = open_star(spark, source)
    campaigns = _campaign_targets(star)
    patients = star.read(PATIENTS)
    target_sizes = (
        patients.select(F.explode(_patient_targets()).alias("target"))
        .groupBy("target")
        .agg(F.count("*").alias("audience_size"))
    )
    audience_sizes = campaigns.join(target_sizes, "target", "left").drop("target")

    matches_target = F.array_contains(_patient_targets(), F.col("target"))
    in_audience = (F.col("known") & matches_target).eqNullSafe(True)
    reached_patients = (
        star.read(RESPONSES)
        .dropna(subset=["patient_id"])
        .groupBy("campaign_id", "patient_id")
        .agg(F.bool_or("engaged_flag").alias("engaged"))
        .join(patients.withColumn("known", F.lit(True)), "patient_id", "left")
        .join(broadcast_if_small(campaigns), "campaign_id")
        .select(
            "campaign_id",
            in_audience.cast("int").alias("touched_in_audience"),
            (in_audience & F.col("engaged")).cast("int").alias("engaged_in_audience"),
            (~in_audience).cast("int").alias("touched_outside"),
        )
    )
    return totals(audience_sizes, reached_patients, by=["campaign_id"]).withColumn(
        "coverage", ratio("touched_in_audience", "audience_size")
    )


def _target_key(segment: Column, department: Column) -> Column:
    """Build a join key. A null department means any department; nulls in a struct compare equal."""
    return F.struct(
        segment.alias("segment"), department.cast("string").alias("department")
    )


def _campaign_targets(star: Star) -> DataFrame:
    raw_segment = F.col("target_segment")
    segment = F.when(raw_segment.isin(*SEGMENT_RULES), raw_segment).otherwise(
        ALL_SEGMENT
    )
    target = _target_key(segment, F.col("target_department_id"))
    return star.read(CAMPAIGNS).select("campaign_id", target.alias("target"))


def _patient_targets() -> Column:
    """Build an array of the target keys that a patient matches, with null for each non-match."""
    primary_department = F.col("primary_department_id")
    targets = []
    for segment, rule in {ALL_SEGMENT: "true", **SEGMENT_RULES}.items():
        targets.append(F.when(F.expr(rule), _target_key(F.lit(segment), F.lit(None))))
        targets.append(
            F.when(
                F.expr(rule) & primary_department.isNotNull(),
                _target_key(F.lit(segment), primary_department),
            )
        )
    return F.array(*targets)
