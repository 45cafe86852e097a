"""Load encounters, quarantining rows that violate the declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import look_up
from wardlight.operators.tallies import union_by_name
from wardlight.plans.quality.constraints import outside_domain
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize, output_folder, store
from wardlight.sources.schemas import DEPARTMENTS, ENCOUNTERS, PATIENTS, PROVIDERS
from wardlight.sources.star import Source, Star, open_star

_FOREIGN_KEY_CHECKS = {
    "unknown_patient": PATIENTS,
    "unknown_provider": PROVIDERS,
    "unknown_department": DEPARTMENTS,
}


def encounters_validated_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Deduplicate encounters and write each to `valid_encounters` or `quarantined_encounters`.

    Both tables record the number of identical source rows in `copies`, and the quarantine table
    lists all rejection `reasons`. Nulls never count as violations. Returns each encounter's
    destination, read back from the two tables.
    """
    folder = output_folder(spark, output)
    checked_df = materialize(
        _with_rejection_reasons(open_star(spark, source), calendar)
    )
    is_valid = F.col("reasons") == ""
    valid_df = store(
        checked_df.filter(is_valid).drop("reasons"), f"{folder}/valid_encounters"
    )
    quarantined_df = store(
        checked_df.filter(~is_valid), f"{folder}/quarantined_encounters"
    )
    tables = {"warehouse": valid_df, "quarantine": quarantined_df}
    stored_df = union_by_name(
        df.withColumn("destination", F.lit(name)) for name, df in tables.items()
    )
    return stored_df.select("encounter_id", "copies", "reasons", "destination").fillna(
        "", ["reasons"]
    )


def _with_rejection_reasons(star: Star, calendar: Calendar) -> DataFrame:
    """Return deduplicated encounters with their rejection `reasons` and number of `copies`.

    Encounters are joined only to the orphaned foreign keys, which are usually few.
    """
    raw_df = star.read(ENCOUNTERS)
    df = raw_df
    for reason, parent in _FOREIGN_KEY_CHECKS.items():
        foreign_keys = (
            raw_df.select(parent.key, F.lit(True).alias(reason)).dropna().distinct()
        )
        orphaned_keys = foreign_keys.join(star.read(parent), parent.key, "left_anti")
        df = look_up(df, materialize(orphaned_keys), [parent.key])
    violations = {
        **{reason: F.col(reason) for reason in _FOREIGN_KEY_CHECKS},
        "off_calendar": ~calendar.holds("encounter_date"),
        "bad_type": outside_domain(ENCOUNTERS, "encounter_type"),
        "bad_status": outside_domain(ENCOUNTERS, "status"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    checked_df = df.select(*ENCOUNTERS.columns, reasons.alias("reasons"))
    return checked_df.groupBy(*checked_df.columns).agg(F.count("*").alias("copies"))
