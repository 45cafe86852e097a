"""Year-to-date and prior-year measures under any filter context.

Facts are aggregated once per period, and year-to-date ratios are derived from running totals.
Distinct patient counts also use a running total, based on a separate count of each patient in
their first active period of the year.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.metrics import ADDITIVE_MEASURES
from wardlight.functions.periods import month_attributes
from wardlight.operators.tallies import union_by_name, totals
from wardlight.plans.measures.context import Attribute, Context, JoinPlan
from wardlight.plans.measures.library import (
    PERIOD_MEASURES,
    required_aggregates,
    measure_expression,
)
from wardlight.plans.measures.tallying import (
    NEW_IN_YEAR,
    MeasureAggregator,
    align_aggregates,
    year_of,
)
from wardlight.sources.calendar import Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import DATES, DIMENSIONS, FACTS, Table
from wardlight.sources.star import Star

TIME_PREFIXES = ("ytd_", "last_year_", "last_year_ytd_")
# Maps each time measure to its base measure.
TIME_MEASURES = {
    prefix + name: name for prefix in TIME_PREFIXES for name in PERIOD_MEASURES
}


@dataclass(frozen=True)
class Grain:
    """A time grain: its date column and the date columns that are constant within a period."""

    column: str
    per_year: int
    constant: tuple[str, ...]


GRAINS = {
    "month": Grain(
        "year_month", 12, ("year", "quarter", "year_month", "month", "month_name")
    ),
    "quarter": Grain("quarter", 4, ("year", "quarter")),
    "year": Grain("year", 1, ("year",)),
}


def evaluate_time_measures(
    star: Star,
    measures: Sequence[str],
    context: Context,
    calendar: Calendar,
    scores: DataFrame | None,
) -> DataFrame:
    """Implement `evaluate` for requests that include `TIME_MEASURES`."""
    period, grain = _resolve_period(context)
    group_cols = [name for name in context.by if name != period]
    period_cols = {f"{DATES.name}.{column}" for column in grain.constant}
    fact_filters = {
        column: spec
        for column, spec in context.filters.items()
        if column not in period_cols
    }
    aggregator = MeasureAggregator(
        star, replace(context, filters=fact_filters), calendar, scores
    )

    base_measures = list(
        dict.fromkeys(TIME_MEASURES.get(name, name) for name in measures)
    )
    aggregate_names = required_aggregates(base_measures)
    ytd_sources = {
        name: name
        for fact in FACTS
        for name in ADDITIVE_MEASURES[fact]
        if name in aggregate_names
    }
    if "active_patients" in aggregate_names:
        ytd_sources["active_patients"] = NEW_IN_YEAR
    aggregates = _densify_periods(
        aggregator, aggregate_names | set(ytd_sources.values()), period, grain
    )

    ytd_window = Window.partitionBy(*group_cols, year_of(period)).orderBy(period)
    lag_window = Window.partitionBy(*group_cols).orderBy(period)
    measure_struct = F.struct(
        *(measure_expression(name).alias(name) for name in base_measures)
    )
    this_year = {name: F.col("own")[name] for name in base_measures}
    this_year |= {f"ytd_{name}": F.col("to_date")[name] for name in base_measures}
    last_year = {
        f"last_year_{name}": F.lag(value, grain.per_year).over(lag_window)
        for name, value in this_year.items()
    }
    result = (
        aggregates.withColumn("own", measure_struct)
        .withColumns(
            {
                name: F.sum(column).over(ytd_window)
                for name, column in ytd_sources.items()
            }
        )
        .select(*context.by, "own", measure_struct.alias("to_date"))
        .select(
            *context.by,
            *((this_year | last_year)[name].alias(name) for name in measures),
        )
    )
    if fact_filters.keys() == context.filters.keys():
        return result
    selected_periods = _members(
        calendar.date_dimension(star.spark), DATES, context, [period]
    )
    return result.join(F.broadcast(selected_periods), period, "left_semi").select(
        *result.columns
    )


def _resolve_period(context: Context) -> tuple[str, Grain]:
    grain_by_column = {
        f"{DATES.name}.{grain.column}": grain for grain in GRAINS.values()
    }
    date_groups = [
        name
        for name, column in context.by.items()
        if Attribute.named(column).table is DATES
    ]
    if len(date_groups) != 1 or context.by[date_groups[0]] not in grain_by_column:
        raise ValueError(
            f"time measures need one grouping by date, of {list(grain_by_column)}"
        )
    return date_groups[0], grain_by_column[context.by[date_groups[0]]]


def _densify_periods(
    aggregator: MeasureAggregator, aggregate_names: set[str], period: str, grain: Grain
) -> DataFrame:
    """Return aggregates for every group and calendar period, including periods without data."""
    context = aggregator.context
    keys = list(aggregator.context.by)
    group_cols = [name for name in keys if name != period]
    aggregate_dfs = aggregator.tallies(aggregate_names)
    full_grain_dfs = [df for df in aggregate_dfs if set(keys) <= set(df.columns)]
    aggregates = materialize(align_aggregates(full_grain_dfs, keys))

    members = (
        [aggregates.select(*group_cols)]
        if group_cols
        else [aggregator.star.spark.range(1).select()]
    )
    tables = {Attribute.named(context.by[name]).table for name in group_cols}
    if len(tables) == 1 and (table := tables.pop()) in DIMENSIONS:
        members.append(_members(aggregator.table(table), table, context, group_cols))
    months = aggregator.calendar.month_starts()
    periods = F.array_distinct(
        F.transform(months, lambda day: month_attributes(day)[grain.column])
    )
    spine = union_by_name(members).distinct().withColumn(period, F.explode(periods))
    coarse_grain_dfs = [df for df in aggregate_dfs if not set(keys) <= set(df.columns)]
    return align_aggregates(
        [totals(spine, aggregates, by=keys), *coarse_grain_dfs], keys
    )


def _members(
    df: DataFrame, table: Table, context: Context, group_cols: list[str]
) -> DataFrame:
    """Apply the context's filters on `table` and select the grouping columns."""
    aliased = df.select(
        *(F.col(n).alias(Attribute(table, n).label) for n in table.columns)
    )
    group_exprs = (
        F.col(Attribute.named(context.by[name]).label).alias(name)
        for name in group_cols
    )
    return aliased.filter(JoinPlan.to(table, context).passes(aliased.columns)).select(
        *group_exprs
    )
