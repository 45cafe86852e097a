"""Spark column expressions for locating and masking regex matches in text.

A span has a `kind`, a `start` and an exclusive `end`. Offsets are zero-based, in code points.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex.

    `pattern` must not match the empty string. A match rejected by `accept` is dropped, and its
    text is not searched again.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = F.isnotnull

    def spans(self, text: Column, condition: Column | bool = True) -> Column:
        """Return the accepted spans, or an empty array if `text` is null or `condition` is not true."""
        pattern = F.lit(self.pattern)

        def to_span(match: Column, end: Column) -> Column:
            span = _span(F.lit(self.kind), end - F.length(match), end)
            return F.when(self.accept(match), span)

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
            lengths = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            return F.array_compact(
                F.zip_with(matches, _prefix_scan(lengths, operator.add), to_span)
            )

        matched_spans = bind(F.regexp_extract_all(text, pattern, 0), locate_matches)
        # Coalesce null to false, because only false short-circuits the regex search below.
        should_search = F.coalesce(F.lit(condition), F.lit(False))
        return F.when(
            should_search & text.rlike(self.pattern), matched_spans
        ).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Deduplicate spans and sort them by start, then position in `kinds`, then end."""

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(F.get(sorted_spans, i - 1))
        )

    return bind(F.sort_array(F.transform(spans, add_sort_key))["span"], deduplicate)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `<kind>` placeholder. Spans must be sorted by start.

    Overlapping spans are merged into one placeholder, which takes the kind of the first.
    """

    def apply_masks(max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            gap = F.substring(text, max_ends[i] + 1, span["start"] - max_ends[i])
            segment = F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    return bind(_prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), apply_masks)


def _span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values. Each step doubles the stride
    (Hillis-Steele scan), avoiding the quadratic cost of growing an array one element at a time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(x: Column, i: Column) -> Column:
            return combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))

        return F.when(
            stride < F.size(acc), F.transform(acc, combine_with_previous)
        ).otherwise(acc)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)
