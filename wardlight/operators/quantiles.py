"""Exact quantiles of columns with more distinct values than one task can hold.

Spark's `percentile` keeps every distinct value in one task. Clamping a column to a bracket around
the quantile preserves the quantile and limits the distinct values to those inside the bracket. Each
scan with a quantile sketch shrinks the bracket by a factor of about 200, and no rows are shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_VALUES_IN_BRACKET = 500_000
_GRID_STEPS = 1_000
_GRID = " ".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
_SKETCH_ACCURACY = 10 * _GRID_STEPS


def exact_quantiles(
    rows: DataFrame,
    wanted: Mapping[str, float],
    max_values: int = MAX_VALUES_IN_BRACKET,
) -> dict[str, float | None]:
    """Return the linearly interpolated quantile of each column in `wanted`, or None if all null.

    One scan is enough when a quantile falls well inside a run of equal values. Otherwise `rows` is
    scanned several times, so it should be materialized or cheap to compute.
    """
    brackets = {
        name: _Bracket(name, probability) for name, probability in wanted.items()
    }
    pending = list(brackets.values())
    while pending:
        sketches = rows.agg(*(bracket.sketch() for bracket in pending)).first()
        narrowed = [
            bracket.narrow(sketch)
            for bracket, sketch in zip(pending, sketches, strict=True)
        ]
        pending = [
            new
            for new in narrowed
            if new.size > max_values and new != brackets[new.column]
        ]
        brackets.update({bracket.column: bracket for bracket in narrowed})
    lower_bounds = {name: bracket.low for name, bracket in brackets.items()}
    quantile_exprs = [
        bracket.quantile()
        for bracket in brackets.values()
        if bracket.low < bracket.high
    ]
    return (
        lower_bounds | rows.agg(*quantile_exprs).first().asDict()
        if quantile_exprs
        else lower_bounds
    )


@dataclass(frozen=True)
class _Bracket:
    """Bounds that enclose a quantile, with about `size` values strictly between them."""

    column: str
    probability: float
    low: float = -math.inf
    high: float = math.inf
    size: float = math.inf

    def sketch(self) -> Column:
        value = F.col(self.column).cast("double")
        value_in_bracket = F.when((value > self.low) & (value < self.high), value)
        probabilities = F.split(F.lit(_GRID), " ").cast("array<double>")
        return F.struct(
            F.count(value).alias("known"),
            F.count_if(value <= self.low).alias("below"),
            F.count(value_in_bracket).alias("inside"),
            F.percentile_approx(
                value_in_bracket, probabilities, _SKETCH_ACCURACY
            ).alias("grid"),
        )

    def narrow(self, sketch: Row) -> "_Bracket":
        """Return a bracket narrowed to the grid points around the quantile's rank.

        The margin of one grid step is ten times the sketch's error bound; the margin of two ranks
        covers both neighbours that the quantile is interpolated between.
        """
        if not sketch.inside:
            return _Bracket(self.column, self.probability, self.low, self.high, 0)
        rank = self.probability * (sketch.known - 1) + 1 - sketch.below
        low_index = (
            min(math.floor((rank - 2) / sketch.inside * _GRID_STEPS), _GRID_STEPS) - 1
        )
        high_index = max(math.ceil((rank + 2) / sketch.inside * _GRID_STEPS), 0) + 1
        return _Bracket(
            self.column,
            self.probability,
            low=sketch.grid[low_index] if low_index >= 0 else self.low,
            high=sketch.grid[high_index] if high_index <= _GRID_STEPS else self.high,
            size=sketch.inside * (high_index - low_index + 1) / _GRID_STEPS,
        )

    def quantile(self) -> Column:
        value = F.col(self.column).cast("double")
        clamped = F.when(value < self.low, self.low).when(value > self.high, self.high)
        return F.percentile(clamped.otherwise(value), self.probability).alias(
            self.column
        )
