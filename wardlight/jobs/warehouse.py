"""Full reload of the warehouse from the source systems' CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.copies import ROWS_PER_SAMPLED_ROW, find_duplicate_rows
from wardlight.operators.tallies import union_by_name
from wardlight.operators.together import run_concurrently
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import read_source_csv, sample_source_csv
from wardlight.sources.layout import merge_duplicates
from wardlight.sources.schemas import DATES, SOURCE_TABLES, WAREHOUSE_TABLES, Table
from wardlight.sources.star import Warehouse


def load_warehouse(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    multiline: bool | None = None,
) -> DataFrame:
    """Overwrite the warehouse in `output` with each `<table>.csv` and the date dimension.

    Rows are deduplicated by primary key; orphaned foreign keys and invalid values are loaded as is.
    If the load fails, readers still see the complete previous warehouse. `multiline` specifies
    whether quoted values span lines and is inferred from the files by default.

    Returns the number of rows read, rows loaded and null cells stored for each table.
    """
    warehouse = Warehouse.begin_load(spark, output)
    load_table = partial(_load_table, warehouse, csv_folder, multiline)
    run_concurrently(spark, [partial(load_table, table) for table in SOURCE_TABLES])
    warehouse.replace(DATES, calendar.date_dimension(spark))
    warehouse.finish_load()
    return union_by_name(_stored_counts(warehouse, table) for table in WAREHOUSE_TABLES)


def source_path(csv_folder: str, table: Table) -> str:
    """Return the expected path of a table's CSV file or directory of CSV files."""
    return f"{csv_folder}/{table.name}.csv"


def _load_table(
    warehouse: Warehouse, csv_folder: str, multiline: bool | None, table: Table
) -> None:
    """Load one table, merging duplicate rows and keeping their earliest arrival time.

    Rows that share a primary key should never conflict, so only the stored keys are checked for
    uniqueness. On a conflict, the table is rewritten with the maximum row per key, which keeps the
    result deterministic.
    """
    spark = warehouse.spark
    path = source_path(csv_folder, table)
    sample = None
    if table.date_column:
        sample, has_line_breaks = sample_source_csv(
            spark, path, table, ROWS_PER_SAMPLED_ROW
        )
        if multiline is None and not has_line_breaks:
            multiline = False
    source_df = read_source_csv(spark, path, table, multiline)
    source_df = source_df.withColumn("copies", F.lit(1).cast("long"))
    deduped_df = merge_duplicates(table, source_df)
    warehouse.replace(table, source_df if table.date_column else deduped_df, sample)
    if not find_duplicate_rows(warehouse.stored(table).select(table.key)).isEmpty():
        resolved_df = deduped_df.groupBy(table.key).agg(
            F.max(F.struct(*table.columns[1:])).alias("values"),
            F.sum("copies").alias("copies"),
        )
        warehouse.replace(table, resolved_df.select(table.key, "values.*", "copies"))


def _stored_counts(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.stored(table).agg(
        F.lit(table.name).alias("table_name"),
        F.zeroifnull(F.sum("copies")).alias("rows_read"),
        F.count("*").alias("rows_loaded"),
        sum(F.count_if(F.col(name).isNull()) for name in table.columns).alias(
            "null_cells"
        ),
    )
