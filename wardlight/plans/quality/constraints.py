"""Key, not-null and domain constraint checks. Source rows are counted without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardlight.operators.tallies import union_by_name
from wardlight.sources import codes
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    DIMENSIONS,
    ENCOUNTERS,
    EVENTS,
    FOREIGN_KEYS,
    INT,
    SOURCE_TABLES,
    SURVEYS,
    TEXT,
    Table,
    schema_of,
)
from wardlight.sources.star import Source, open_star

CODE_LISTS = {
    (EVENTS, "event_type"): codes.EVENT_TYPES,
    (ENCOUNTERS, "encounter_type"): codes.ENCOUNTER_TYPES,
    (ENCOUNTERS, "status"): codes.ENCOUNTER_STATUSES,
}
SCALES = {
    (SURVEYS, "nps_score"): codes.NPS_SCALE,
    (SURVEYS, "csat_score"): codes.CSAT_SCALE,
}


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate or null primary keys with total (`copies`) and distinct (`versions`) rows.

    A single version indicates exact duplicates; multiple versions indicate conflicting records.
    """
    star = open_star(spark, source)
    return union_by_name(
        star.read(table)
        .groupBy(*table.columns)
        .count()
        .groupBy(_table_name_column(table), F.col(table.key).alias("key_value"))
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter((F.col("copies") > 1) | F.col("key_value").isNull())
        for table in SOURCE_TABLES
    )


def dq_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and blank strings per source column. Only nulls in required columns fail."""
    star = open_star(spark, source)
    profiles = union_by_name(
        star.read(table)
        .agg(
            F.array(*(_column_profile(table, field) for field in table.schema)).alias(
                "columns"
            )
        )
        .select(_table_name_column(table), F.inline("columns"))
        for table in SOURCE_TABLES
    )
    return profiles.withColumn(
        "passed", ~F.col("is_required") | (F.col("null_count") == 0)
    )


def dq_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphan row and key counts, and the most frequent orphan value, per foreign key.

    Rows are aggregated by value before the dimension join, so a hot key is looked up only once.
    """
    star = open_star(spark, source)
    fk_values = union_by_name(
        star.read(fk.child).select(
            F.lit(index).alias("link"),
            F.lit(DIMENSIONS.index(fk.parent)).alias("parent"),
            F.col(fk.column).alias("value"),
        )
        for index, fk in enumerate(FOREIGN_KEYS)
    )
    parent_keys = union_by_name(
        star.read(parent).select(
            F.lit(index).alias("parent"), F.col(parent.key).alias("value")
        )
        for index, parent in enumerate(DIMENSIONS)
    )
    row_count = F.col("count")
    is_orphan = F.col("value").isNotNull() & F.col("known").isNull()
    orphan_stats = (
        fk_values.groupBy("link", "parent", "value")
        .count()
        .join(parent_keys.withColumn("known", F.lit(True)), ["parent", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(F.col("value").isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.min(F.when(is_orphan, F.struct(-row_count, "value")))["value"].alias(
                "worst_key"
            ),
        )
    )
    fk_metadata = literal_rows(
        spark,
        [
            (i, fk.child.name, fk.column, fk.parent.name)
            for i, fk in enumerate(FOREIGN_KEYS)
        ],
        schema_of(link=INT, child_table=TEXT, child_column=TEXT, parent_table=TEXT),
    )
    return fk_metadata.join(orphan_stats, "link", "left").drop("link").fillna(0)


def dq_domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report each invalid code or out-of-range score with its row count and lowest primary key."""
    star = open_star(spark, source)
    violations = union_by_name(
        star.read(table)
        .filter(outside_domain(table, column))
        .select(
            _table_name_column(table),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
            F.col(table.key).alias("row_key"),
        )
        for table, column in (*CODE_LISTS, *SCALES)
    )
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        F.count("*").alias("row_count"), F.min("row_key").alias("first_id")
    )


def outside_domain(table: Table, column: str) -> Column:
    """Return a predicate that is true for values outside the column's domain and null for nulls."""
    if (table, column) in SCALES:
        return ~F.col(column).between(*SCALES[table, column])
    return ~F.col(column).isin(*CODE_LISTS[table, column])


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _column_profile(table: Table, field: StructField) -> Column:
    value = F.col(field.name)
    is_blank = F.trim(value) == "" if field.dataType == TEXT else F.lit(False)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
        F.lit(field.name in (table.key, *table.not_null)).alias("is_required"),
    )
