"""Evaluate measures under a filter context.

Each source table is aggregated separately by the groupings that apply to it. Ratios are computed
only after those aggregates have been combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.measures.context import Context
from wardlight.plans.measures.library import (
    MEASURES,
    required_aggregates,
    measure_expression,
)
from wardlight.plans.measures.over_time import TIME_MEASURES, evaluate_time_measures
from wardlight.plans.measures.tallying import MeasureAggregator, align_aggregates
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.star import Source, open_star


def evaluate(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str],
    context: Context,
    calendar: Calendar = DEFAULT_CALENDAR,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested `MEASURES` for each combination of grouping values that has data.

    - A grouping or filter affects only the tables it propagates to. A measure is repeated across
      groupings that do not apply to it; for example, the patient count repeats across months.
    - Rows with a null or unmatched foreign key fall into the null group.
    - If the context references a date column, facts outside the calendar range are excluded.
    - Counts default to 0. Rates are unrounded fractions, or null if the denominator is zero.

    `TIME_MEASURES`, such as `ytd_nps`, `last_year_nps` and `last_year_ytd_nps`, require grouping by
    month, quarter or year. The result then has a row for every group and period. If the other
    groupings come from a single dimension, all of its members are included. Filters on whole
    periods select output rows without affecting their values. Prior-year values are null if the
    corresponding period is outside the calendar.

    `scores` is the published scores table. If omitted, scores are computed on demand as of the
    calendar's last day.
    """
    base_measures = [TIME_MEASURES.get(name, name) for name in measures]
    if unknown := [name for name in base_measures if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    aggregate_names = required_aggregates(base_measures)
    if conflicts := sorted(context.by.keys() & {*aggregate_names, *measures}):
        raise ValueError(
            f"the groupings {conflicts} are named like measures; name them otherwise"
        )
    star = open_star(spark, source)
    if base_measures != list(measures):
        return evaluate_time_measures(star, measures, context, calendar, scores)
    aggregates = align_aggregates(
        MeasureAggregator(star, context, calendar, scores).tallies(aggregate_names),
        list(context.by),
    )
    return aggregates.select(
        *context.by, *(measure_expression(name).alias(name) for name in measures)
    )
