"""Aggregation of base measures under a filter context.

Each table is aggregated independently by the groupings that apply to it. Facts are pre-aggregated
per patient before joining the patient dimension, which limits skew from highly active patients.
Other dimensions are joined before that aggregation, as their foreign keys would otherwise have to
stay in the grouping and leave more rows per patient.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.metrics import ADDITIVE_MEASURES, additive_measure_columns
from wardlight.functions.periods import (
    date_attributes,
    month_attributes,
    month_start,
    trailing_months_start,
)
from wardlight.operators.joins import broadcast_if_small, join_null_safe, look_up
from wardlight.operators.tallies import count_patients, sum_fact_rows, totals
from wardlight.plans.measures.context import Attribute, Context, JoinPlan
from wardlight.plans.measures.library import ROLLING_MONTHS
from wardlight.plans.scoring.score import scored_features, scored_patients
from wardlight.sources.calendar import Calendar
from wardlight.sources.schemas import (
    DATES,
    EVENTS,
    FACTS,
    PATIENTS,
    SCORES,
    ForeignKey,
    Table,
)
from wardlight.sources.star import Star

# Base measure that counts each patient only in their first active period of the year.
NEW_IN_YEAR = "patients_new_in_year"

# Columns of the scores table that are not needed for scoring and are computed only on request.
_EXTRA_FEATURES = {
    "events_180d",
    "avg_session_sec",
    "telehealth_visits",
    "no_shows",
    "avg_csat",
}
# These periods are grouped by their start date and formatted as strings after aggregation.
_PERIOD_UNITS = {
    Attribute(DATES, "year_month"): "month",
    Attribute(DATES, "quarter"): "quarter",
}


def year_of(period_col: str) -> Column:
    """Extract the year as a string from a year, date, month label or quarter label column."""
    return F.left(F.col(period_col).cast("string"), F.lit(4))


def align_aggregates(aggregates: list[DataFrame], group_cols: list[str]) -> DataFrame:
    """Merge aggregates into one row per group. Coarser-grained values repeat and add no rows."""
    full_grain = [df for df in aggregates if set(group_cols) <= set(df.columns)]
    if not full_grain:
        raise ValueError(f"none of the measures can be grouped by all of {group_cols}")
    result = (
        full_grain[0] if len(full_grain) == 1 else totals(*full_grain, by=group_cols)
    )
    for df in aggregates:
        join_keys = [name for name in group_cols if name in df.columns]
        measure_cols = [name for name in df.columns if name not in group_cols]
        if join_keys == group_cols:
            continue
        if join_keys:
            result = join_null_safe(result, df, join_keys, "left").fillna(
                0, measure_cols
            )
        else:
            result = result.withColumns(
                {name: df.select(name).scalar() for name in measure_cols}
            )
    return result


class MeasureAggregator:
    """Aggregates each table's base measures by the groupings that apply to it."""

    def __init__(
        self, star: Star, context: Context, calendar: Calendar, scores: DataFrame | None
    ) -> None:
        self.star = star
        self.context = context
        self.calendar = calendar
        self.published_scores = scores

    def tallies(self, required: set[str]) -> list[DataFrame]:
        aggregates = []
        for table, available in ADDITIVE_MEASURES.items():
            additive = [name for name in available if name in required]
            distinct = (
                required & {"active_patients", NEW_IN_YEAR}
                if table is EVENTS
                else set()
            )
            if additive or distinct:
                plan = JoinPlan.to(table, self.context)
                aggregates.append(
                    self._summed(plan, self._home_rows(plan), additive, distinct)
                )
        if "prior_active_patients" in required:
            aggregates.append(self._month_before(JoinPlan.to(EVENTS, self.context)))
        if "rolling_days" in required:
            aggregates.append(self._rolling(JoinPlan.to(EVENTS, self.context)))
        return aggregates

    def _home_rows(self, plan: JoinPlan) -> DataFrame:
        """Read the plan's base table, applying any date filters and adding aliased date columns."""
        if not plan.attributes(DATES):
            return self.table(plan.home)
        return _with_dates(plan, self.star.fact(plan.home, self.calendar))

    def _summed(
        self, plan: JoinPlan, df: DataFrame, additive: list[str], distinct: set[str]
    ) -> DataFrame:
        """Aggregate `additive` measures and `distinct` patient counts by the plan's groupings."""
        patient_fk = ForeignKey(plan.home, "patient_id", PATIENTS)
        deferred_fk = (
            patient_fk if plan.home in FACTS and patient_fk in plan.joins else None
        )
        joined_df = self._widened(plan, plan.home, df, without=deferred_fk)
        df = joined_df.filter(plan.passes(set(joined_df.columns) - set(df.columns)))
        group_cols = list(dict.fromkeys(attr.label for attr in plan.groups.values()))
        available_cols = [label for label in group_cols if label in df.columns]
        grain = (
            [*available_cols, "patient_id"]
            if distinct or deferred_fk
            else available_cols
        )

        if not additive:
            df = df.select(*grain).distinct()
        elif plan.home in FACTS:
            df = sum_fact_rows(self.star, plan.home, df, grain, additive)
        else:
            df = totals(
                df.select(*grain, *additive_measure_columns(plan.home, *additive)),
                by=grain,
            )
        if distinct:
            df = count_patients(df)
        if NEW_IN_YEAR in distinct:
            is_partitioned_by_patient = additive and self.star.has_copies
            df = df if is_partitioned_by_patient else df.repartition("patient_id")
            df = _with_new_in_year(plan, df, grain)
        if deferred_fk:
            patients = broadcast_if_small(self._dimension(plan, deferred_fk))
            df = df.join(patients, "patient_id", "left").filter(
                plan.passes(patients.columns)
            )
        if "patient_id" in grain:
            df = totals(
                df.select(*group_cols, *additive, *sorted(distinct)), by=group_cols
            )
        return df.select(*_output_columns(plan), *additive, *sorted(distinct))

    def _widened(
        self,
        plan: JoinPlan,
        table: Table,
        df: DataFrame,
        without: ForeignKey | None = None,
    ) -> DataFrame:
        """Add the table's aliased attributes and recursively join those of its dimensions."""
        df = df.select("*", *_aliased_attributes(plan, table))
        for fk in plan.joins:
            if fk.child is table and fk != without:
                dim_df = self._dimension(plan, fk)
                is_one_to_one = fk.column == table.key
                keys = [fk.column]
                df = (
                    df.join(dim_df, keys, "left")
                    if is_one_to_one
                    else look_up(df, dim_df, keys)
                )
        return df

    def _dimension(self, plan: JoinPlan, fk: ForeignKey) -> DataFrame:
        """Return the referenced dimension's aliased attributes, keyed by the foreign key column."""
        dim_df = self.table(fk.parent)
        joined_df = self._widened(plan, fk.parent, dim_df)
        attribute_cols = joined_df.drop(*dim_df.columns).columns
        return joined_df.select(F.col(fk.parent.key).alias(fk.column), *attribute_cols)

    def _month_before(self, plan: JoinPlan) -> DataFrame:
        """Count active patients over each group's dates shifted back one month.

        A full month maps to the full prior month.
        """
        shifted = F.add_months("day", -1)
        is_month_end = F.col("day") == self.calendar.month_end("day")
        dates = F.sequence(
            shifted, F.when(is_month_end, F.last_day(shifted)).otherwise(shifted)
        )
        prior_days = (
            self._date_groups(plan).withColumn("day", F.explode(dates)).distinct()
        )
        events = self.star.fact(EVENTS, self.calendar).join(
            F.broadcast(prior_days), "day"
        )
        active_counts = self._summed(plan, events, [], {"active_patients"})
        return active_counts.withColumnRenamed(
            "active_patients", "prior_active_patients"
        )

    def _rolling(self, plan: JoinPlan) -> DataFrame:
        """Sum daily active patients over the three months ending on each group's last day."""
        other_groups = {
            name: attr for name, attr in plan.groups.items() if attr.table is not DATES
        }
        daily_plan = replace(
            plan,
            groups={**other_groups, "window_day": Attribute(DATES, DATES.key)},
            filters=tuple(
                (attr, pred) for attr, pred in plan.filters if attr.table is not DATES
            ),
        )
        daily = self._summed(
            daily_plan, self._home_rows(daily_plan), [], {"active_patients"}
        )

        last_day = F.col("last_day")
        date_range = F.sequence(
            trailing_months_start(last_day, ROLLING_MONTHS), last_day
        )
        window_days = (
            self._date_groups(plan)
            .groupBy(*_output_columns(plan, DATES))
            .agg(F.max("day").alias("last_day"))
            .withColumn("window_day", F.explode(date_range))
        )
        active_counts = (
            daily.filter(F.col("active_patients") > 0)
            .join(F.broadcast(window_days), "window_day")
            .select(
                *plan.groups,
                F.col("active_patients").alias("rolling_patient_days"),
                F.lit(1).alias("rolling_days"),
            )
        )
        return totals(active_counts, by=list(plan.groups))

    def _date_groups(self, plan: JoinPlan) -> DataFrame:
        """Return each `day` that passes the date filters, with its aliased grouping columns."""
        labels = dict.fromkeys(
            attr.label for attr in plan.groups.values() if attr.table is DATES
        )
        days = self.calendar.days(self.star.spark).withColumn(
            "month_start", month_start("day")
        )
        return _with_dates(plan, days).select("day", *labels)

    def table(self, table: Table) -> DataFrame:
        return self._scores if table is SCORES else self.star.read(table)

    @cached_property
    def _scores(self) -> DataFrame:
        if self.published_scores is not None:
            return self.published_scores
        attributes = map(
            Attribute.named, (*self.context.by.values(), *self.context.filters)
        )
        columns = {attr.column for attr in attributes if attr.table is SCORES}
        score_fn = scored_features if columns & _EXTRA_FEATURES else scored_patients
        return score_fn(self.star, self.calendar.end)


def _with_new_in_year(
    plan: JoinPlan, patient_df: DataFrame, grain: list[str]
) -> DataFrame:
    """Add a column that counts each patient in their first active period of the year.

    The window leaves rows sorted by patient, so the later patient join needs no extra sort.
    """
    (period_col,) = {attr.label for attr in plan.groups.values() if attr.table is DATES}
    other_cols = (name for name in grain if name not in ("patient_id", period_col))
    year_window = Window.partitionBy("patient_id", year_of(period_col), *other_cols)
    is_first_period = F.col(period_col) == F.min(period_col).over(year_window)
    return patient_df.withColumn(
        NEW_IN_YEAR, F.when(is_first_period, F.col("active_patients"))
    )


def _with_dates(plan: JoinPlan, df: DataFrame) -> DataFrame:
    """Add aliased date attributes and apply the date filters.

    Month-level attributes derive from `month_start` to enable partition pruning in the warehouse.
    """
    date_exprs = date_attributes(F.col("day")) | month_attributes(F.col("month_start"))
    date_cols = {attr.label: date_exprs[attr.column] for attr in plan.attributes(DATES)}
    period_starts = {
        attr.label: F.trunc("day", unit) for attr, unit in _PERIOD_UNITS.items()
    }
    return (
        df.withColumns(date_cols)
        .filter(plan.passes(date_cols))
        .withColumns(period_starts)
    )


def _aliased_attributes(plan: JoinPlan, table: Table) -> list[Column]:
    return [F.col(attr.column).alias(attr.label) for attr in plan.attributes(table)]


def _output_columns(plan: JoinPlan, table: Table | None = None) -> list[Column]:
    """Return the grouping columns under the caller's aliases, optionally for one table only."""

    def to_col(attr: Attribute) -> Column:
        key = F.col(attr.label)
        return date_attributes(key)[attr.column] if attr in _PERIOD_UNITS else key

    return [
        to_col(attr).alias(name)
        for name, attr in plan.groups.items()
        if table in (None, attr.table)
    ]
