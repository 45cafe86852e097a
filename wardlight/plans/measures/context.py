"""Filter contexts and their propagation to each table in the model."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.sources.schemas import (
    CAMPAIGNS,
    DATES,
    DEPARTMENTS,
    ENCOUNTERS,
    FACTS,
    PATIENTS,
    PROVIDERS,
    RESPONSES,
    SCORES,
    WAREHOUSE_TABLES,
    ForeignKey,
    Table,
)

# Groupings and filters propagate from parent to child along the shortest join path. Patients and
# scores have a bidirectional one-to-one relationship, which makes the tier a filter dimension.
RELATIONSHIPS = (
    *(ForeignKey(fact, "patient_id", PATIENTS) for fact in FACTS),
    ForeignKey(ENCOUNTERS, "provider_id", PROVIDERS),
    ForeignKey(ENCOUNTERS, "department_id", DEPARTMENTS),
    ForeignKey(RESPONSES, "campaign_id", CAMPAIGNS),
    ForeignKey(SCORES, "patient_id", PATIENTS),
    ForeignKey(PATIENTS, "patient_id", SCORES),
    ForeignKey(PATIENTS, "primary_department_id", DEPARTMENTS),
)
_TABLES = {table.name: table for table in (*WAREHOUSE_TABLES, SCORES)}

Filter = Collection | Callable[[Column], Column]


@dataclass(frozen=True)
class Context:
    """The groupings and filters for a query. Columns are qualified as `table.column`.

    `by` maps output names to columns. `filters` maps each column to its allowed values (None
    matches null) or to a function that builds a predicate from the column.
    """

    by: Mapping[str, str] = field(default_factory=dict)
    filters: Mapping[str, Filter] = field(default_factory=dict)

    def narrowed(self, column: str, new_filter: Filter) -> Self:
        """Return a copy with the filter added, ANDed with any existing filter on the column."""
        existing_filter = self.filters.get(column, lambda _: F.lit(True))
        combined = {
            column: lambda value: _filter_condition(value, existing_filter)
            & _filter_condition(value, new_filter)
        }
        return replace(self, filters={**self.filters, **combined})


@dataclass(frozen=True)
class Attribute:
    """A column of one of the model's tables."""

    table: Table
    column: str

    @classmethod
    def named(cls, name: str) -> Self:
        table, _, column = name.partition(".")
        if table not in _TABLES or column not in _TABLES[table].columns:
            raise ValueError(f"the model has no column {name!r}")
        return cls(_TABLES[table], column)

    @property
    def label(self) -> str:
        """A table-prefixed column alias that stays unique across joins."""
        return f"{self.table.name}__{self.column}"


@dataclass(frozen=True)
class JoinPlan:
    """The groupings and filters that apply to base table `home`, and the ordered joins required."""

    home: Table
    groups: Mapping[str, Attribute]
    filters: tuple[tuple[Attribute, Filter], ...]
    joins: tuple[ForeignKey, ...]

    @classmethod
    def to(cls, base_table: Table, context: Context) -> Self:
        foreign_keys = _shortest_join_paths(base_table)

        def resolve(name: str) -> Attribute | None:
            """Resolve a column name, or return None if it does not apply to the base table.

            Dimension keys resolve to the foreign key, so unmatched IDs keep their value.
            """
            resolved = Attribute.named(name)
            while (
                resolved.table in foreign_keys and resolved.column == resolved.table.key
            ):
                resolved = Attribute(
                    foreign_keys[resolved.table].child,
                    foreign_keys[resolved.table].column,
                )
            date_applies = resolved.table is DATES and base_table.date_column
            return (
                resolved
                if resolved.table is base_table
                or resolved.table in foreign_keys
                or date_applies
                else None
            )

        groups = {
            alias: attr for alias, name in context.by.items() if (attr := resolve(name))
        }
        filters = [
            (attr, spec)
            for name, spec in context.filters.items()
            if (attr := resolve(name))
        ]
        required_tables = {
            attribute.table for attribute in (*groups.values(), *dict(filters))
        }
        for fk in reversed(foreign_keys.values()):
            if fk.parent in required_tables:
                required_tables.add(fk.child)
        joins = tuple(
            fk for fk in foreign_keys.values() if fk.parent in required_tables
        )
        return cls(base_table, groups, tuple(filters), joins)

    def attributes(self, table: Table) -> list[Attribute]:
        """Return the columns of `table` that the plan uses for grouping, filtering or joining."""
        foreign_keys = (Attribute(fk.child, fk.column) for fk in self.joins)
        referenced = (*self.groups.values(), *dict(self.filters), *foreign_keys)
        return [
            attribute
            for attribute in dict.fromkeys(referenced)
            if attribute.table is table
        ]

    def passes(self, columns: Collection[str]) -> Column:
        """Return the combined predicate for filters whose column alias is in `columns`."""
        predicates = [
            _filter_condition(F.col(attr.label), spec)
            for attr, spec in self.filters
            if attr.label in columns
        ]
        return reduce(and_, predicates, F.lit(True))


def _shortest_join_paths(base_table: Table) -> dict[Table, ForeignKey]:
    """Map each reachable table to the last foreign key on its shortest path from `base_table`.

    Entries are in breadth-first order.
    """
    foreign_keys: dict[Table, ForeignKey] = {}
    visited = [base_table]
    for child in visited:
        for fk in RELATIONSHIPS:
            if fk.child is child and fk.parent not in visited:
                foreign_keys[fk.parent] = fk
                visited.append(fk.parent)
    return foreign_keys


def _filter_condition(column: Column, filter_spec: Filter) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    if isinstance(filter_spec, str):
        raise TypeError(
            f"a filter takes a collection of values, such as [{filter_spec!r}]"
        )
    is_allowed = column.isin(*(value for value in filter_spec if value is not None))
    return is_allowed | column.isNull() if None in filter_spec else is_allowed
