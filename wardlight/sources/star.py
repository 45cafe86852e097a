"""Read the star schema from raw Parquet, a loaded warehouse or caller-provided DataFrames."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from os import PathLike
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardlight.functions.periods import month_start
from wardlight.operators.copies import find_duplicate_rows, sample_rows
from wardlight.sources.calendar import Calendar
from wardlight.sources.folders import (
    is_finished,
    read_metadata_file,
    overwrite_writer,
    write_metadata_file,
)
from wardlight.sources.layout import cluster_for_storage
from wardlight.sources.schemas import DATE, LONG, PATIENTS, Table

_COPIES_FIELD = StructField("copies", LONG)
_MONTH_FIELD = StructField("month_start", DATE)
_GENERATIONS = ("even", "odd")


class Star(ABC):
    """Base class for star schema sources. By default, fact tables may contain duplicates."""

    has_copies = True

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared columns, including duplicate rows."""

    def read_distinct(self, table: Table) -> DataFrame:
        """Read a table, deduplicating it if it is a fact table."""
        return (
            self.without_copies(self.read(table))
            if table.date_column
            else self.read(table)
        )

    def panel(self) -> DataFrame:
        """Return the patient panel used as the denominator for participation rates."""
        return self.read(PATIENTS)

    def unfiltered(self) -> "Star":
        """Return the full-population source, for metrics that filters must not affect."""
        return self

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter rows derived from the `unfiltered` tables to this source's patients."""
        return rows

    def fact(self, table: Table, calendar: Calendar | None = None) -> DataFrame:
        """Read a fact table with `day` and `month_start` added, filtered to `calendar` if given."""
        rows = self._with_month(table, calendar).withColumn(
            "day", F.col(table.date_column)
        )
        return rows.filter(calendar.holds("day")) if calendar else rows

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate fact rows already projected to their key and the required columns.

        Rows that share a key are exact duplicates, so this is a plain hash aggregation that
        reduces hot keys map-side, before the shuffle.
        """
        return rows.distinct() if self.has_copies else rows

    def weighted(self, rows: DataFrame, counted: Column | None = None) -> DataFrame:
        """Add a `weight` that sums to 1 per key. Expects the same input as `without_copies`.

        Input rows get weight 1 and are not shuffled; each duplicated key gets a correction row with
        negative weight. Rows that fail `counted` are never summed, so they skip duplicate checks.
        """
        if not self.has_copies:
            return rows.withColumn("weight", F.lit(1))
        candidates = rows if counted is None else rows.filter(counted)
        duplicates = find_duplicate_rows(candidates)
        corrections = duplicates.select(
            *rows.columns, (1 - F.col("copies")).alias("weight")
        )
        return rows.withColumn("weight", F.lit(1)).unionByName(corrections)

    def _with_month(self, table: Table, calendar: Calendar | None) -> DataFrame:
        return self.read(table).withColumn(
            "month_start", month_start(table.date_column)
        )


class RawParquetSource(Star):
    """A directory of raw source data with one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )


class DataFrameSource(Star):
    """DataFrames (e.g. catalog tables or streams) keyed by table name, falling back to `others`."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        others: Star | None = None,
        has_copies: bool = True,
    ) -> None:
        super().__init__(spark)
        self.frames = frames
        self.others = others
        self.has_copies = has_copies

    def read(self, table: Table) -> DataFrame:
        if self.others and table.name not in self.frames:
            return self.others.read(table)
        return self.frames[table.name].select(*table.columns)


class Warehouse(Star):
    """A loaded warehouse with a storage layout optimized for reporting.

    Keys are unique, so queries skip deduplication, their largest shuffle. Facts are partitioned by
    month for partition pruning, and sorted by patient so that per-patient partial aggregation
    reduces the data before the shuffle.

    Loads are numbered and alternate between two directories. Readers use the last committed load
    until the next has written all its tables, so they never see a mix of the two.
    """

    has_copies = False

    def __init__(self, spark: SparkSession, folder: str, load: int) -> None:
        super().__init__(spark)
        self.load = load
        self._generation = f"{folder}/{_GENERATIONS[load % 2]}"
        self._listed: dict[Table, DataFrame] = {}

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self:
        """Open the latest committed load."""
        if not (load := max(_load_numbers(spark, folder), default=0)):
            raise FileNotFoundError(f"no load of the warehouse {folder} has finished")
        return cls(spark, folder, load)

    @classmethod
    def begin_load(cls, spark: SparkSession, folder: str) -> Self:
        """Start the next load, which is hidden from readers until `finish_load` commits it."""
        warehouse = cls(spark, folder, max(_load_numbers(spark, folder), default=0) + 1)
        write_metadata_file(spark, f"{warehouse._generation}/load.json", "")
        return warehouse

    def finish_load(self) -> None:
        write_metadata_file(
            self.spark, f"{self._generation}/load.json", json.dumps({"load": self.load})
        )

    def path(self, table: Table) -> str:
        return f"{self._generation}/{table.name}"

    def stored(self, table: Table) -> DataFrame:
        """Read a table with `copies` (source occurrences per row) and, for facts, `month_start`."""
        if table not in self._listed:
            if not is_finished(self.spark, self.path(table)):
                raise FileNotFoundError(
                    f"{self.path(table)} is missing or was not fully written"
                )
            extra_fields = (
                [_COPIES_FIELD, _MONTH_FIELD] if table.date_column else [_COPIES_FIELD]
            )
            reader = self.spark.read.schema(StructType([*table.schema, *extra_fields]))
            self._listed[table] = reader.parquet(self.path(table))
        return self._listed[table]

    def read(self, table: Table) -> DataFrame:
        return self.stored(table).select(*table.columns)

    def replace(
        self, table: Table, rows: DataFrame, sample: DataFrame | None = None
    ) -> None:
        """Overwrite the table with `rows`, merging duplicates if it is a fact table.

        Pass a `sample` taken at the same rate as `sample_rows` to avoid an extra scan.
        """
        self._listed.pop(table, None)
        if table.date_column:
            sample = sample_rows(rows) if sample is None else sample
            writer = overwrite_writer(cluster_for_storage(table, rows, sample))
            writer.parquet(
                self.path(table), partitionBy=_MONTH_FIELD.name, compression="zstd"
            )
        else:
            overwrite_writer(rows).parquet(self.path(table))

    def _with_month(self, table: Table, calendar: Calendar | None) -> DataFrame:
        rows = self.stored(table).drop(_COPIES_FIELD.name)
        if calendar is None:
            return rows
        return rows.filter(
            F.col(_MONTH_FIELD.name).between(calendar.first_month, calendar.end)
        )


def _load_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return the load number of each existing generation, or 0 if its load is uncommitted."""
    markers = (
        read_metadata_file(spark, f"{folder}/{generation}/load.json")
        for generation in _GENERATIONS
    )
    existing_markers = (marker for marker in markers if marker is not None)
    return [
        json.loads(marker)["load"] if marker.endswith("}") else 0
        for marker in existing_markers
    ]


Source = str | PathLike | Mapping[str, DataFrame] | Star


def open_star(spark: SparkSession, source: Source) -> Star:
    """Resolve `source` to a `Star`. A directory is a warehouse if a load was ever started in it."""
    if isinstance(source, Star):
        return source
    if isinstance(source, Mapping):
        return DataFrameSource(spark, source)
    folder = str(source)
    return (
        Warehouse.latest(spark, folder)
        if _load_numbers(spark, folder)
        else RawParquetSource(spark, folder)
    )
