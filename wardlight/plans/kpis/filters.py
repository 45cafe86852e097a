"""Global dashboard filters, exposed as a data source that any report can read."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import semi_join_dimension
from wardlight.operators.together import run_concurrently
from wardlight.sources.calendar import Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.schemas import FACTS, PATIENTS, Table
from wardlight.sources.star import DataFrameSource, Source, Star, open_star


@dataclass(frozen=True)
class PatientFilter:
    """Global dashboard filters. None disables a filter; an active filter excludes nulls."""

    regions: Collection[str] | None = None
    departments: Collection[str] | None = None
    insurance_types: Collection[str] | None = None

    def apply(self, patients: DataFrame) -> DataFrame:
        allowed_values = {
            "region": self.regions,
            "primary_department_id": self.departments,
            "insurance_type": self.insurance_types,
        }
        for column, values in allowed_values.items():
            if values is not None:
                patients = patients.filter(F.col(column).isin(*values))
        return patients


# Initial filter selection for the filtered dashboard.
DEFAULT_SLICE = PatientFilter(
    regions=("Coastal", "Valley"), insurance_types=("Commercial", "Medicare")
)


class Filtered(Star):
    """A source restricted to the patients matching the filters and their fact rows.

    The participation panel ignores the department filter so that department rates sum to the
    hospital rate. Scores are still scaled against the full population. If no filter is set, all
    rows are kept, including those with unknown patient IDs.
    """

    def __init__(
        self, spark: SparkSession, source: Source, patients: PatientFilter
    ) -> None:
        super().__init__(spark)
        self.patients = patients
        self._whole = open_star(spark, source)
        self._stored: Star | None = None
        self.has_copies = self._whole.has_copies

    def store_facts(self) -> Self:
        """Filter, deduplicate and materialize the fact tables once for reuse across reports."""

        def materialize_fact(fact: Table) -> tuple[str, DataFrame]:
            return fact.name, materialize(self.read_distinct(fact))

        facts = run_concurrently(
            self.spark, [partial(materialize_fact, fact) for fact in FACTS]
        )
        self._stored, self.has_copies = DataFrameSource(self.spark, dict(facts)), False
        return self

    def read(self, table: Table) -> DataFrame:
        if table in FACTS:
            return self.fact(table).select(*table.columns)
        df = self._whole.read(table)
        return self.patients.apply(df) if table is PATIENTS else df

    def fact(self, table: Table, calendar: Calendar | None = None) -> DataFrame:
        if self._stored:
            return self._stored.fact(table, calendar)
        return self.restrict(self._whole.fact(table, calendar))

    def panel(self) -> DataFrame:
        return replace(self.patients, departments=None).apply(self._whole.panel())

    def unfiltered(self) -> Star:
        return self._whole.unfiltered()

    def restrict(self, df: DataFrame) -> DataFrame:
        if self.patients == PatientFilter():
            return self._whole.restrict(df)
        return semi_join_dimension(df, self.read(PATIENTS), "patient_id").select(
            *df.columns
        )
