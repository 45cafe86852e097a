"""Estimate distinct active patients for any period from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.periods import enclosing_periods, month_start
from wardlight.functions.sketches import patient_sketch
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import output_folder, store
from wardlight.sources.schemas import EVENTS
from wardlight.sources.star import Source, open_star


def active_patients_approx_rollup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write a sketch per day and event type, then roll them up without rescanning the events."""
    daily_sketches = (
        open_star(spark, source)
        .fact(EVENTS, calendar)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("day", "event_type")
        .agg(patient_sketch().alias("patients"))
    )
    return roll_up_sketches(
        store(daily_sketches, f"{output_folder(spark, output)}/daily_sketches")
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active patients by month, quarter, year and overall, per event type and `all_types`."""
    merged_sketch = F.hll_union_agg("patients")
    period_keys = ["grain", "period"]
    return (
        daily_sketches.groupBy(month_start("day").alias("month_start"), "event_type")
        .agg(merged_sketch.alias("patients"))
        .select(F.inline(enclosing_periods("month_start")), "event_type", "patients")
        .groupingSets(
            [[*period_keys, "event_type"], period_keys], *period_keys, "event_type"
        )
        .agg(
            (F.grouping("event_type") == 1).alias("all_types"),
            F.hll_sketch_estimate(merged_sketch).alias("approx_active_patients"),
        )
        .select(*period_keys, "all_types", "event_type", "approx_active_patients")
    )
