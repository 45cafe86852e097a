"""CSV I/O for source files and BI exports: UTF-8, header row, doubled quotes, empty for null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.sources.folders import is_finished, materialize, overwrite_writer
from wardlight.sources.schemas import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, **options: str | int) -> None:
    """Overwrite `folder` with `rows`. Row order is preserved across part files sorted by name."""
    overwrite_writer(rows).options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **options,
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | None) -> DataFrame:
    """Read `write_csv` output, as strings if `schema` is None. Raise if the write is incomplete."""
    if not is_finished(spark, folder):
        raise FileNotFoundError(f"{folder} is missing or was not fully written")
    return _read(spark, folder, schema, multiline=True)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header row."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_source_csv(
    spark: SparkSession, path: str, table: Table, multiline: bool | None = None
) -> DataFrame:
    """Read a source CSV file or directory using the table's declared types.

    Columns are matched by name. A missing arrival time column defaults to the file modification
    time. A value that cannot be parsed as its declared type fails the read.

    Files are split across tasks unless they contain multiline quoted values, which make splitting
    unsafe. Detecting such files requires an extra scan; pass `multiline` explicitly to skip it.
    """
    source_schema = _schema_from_header(spark, path, table)
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), "_metadata.file_modification_time"
    )
    columns = [
        name if name in source_schema.names else modified_at.alias(name)
        for name in table.columns
    ]

    multiline_files = _files_with_line_breaks(spark, path) if multiline is None else []
    df = _read(spark, path, source_schema, bool(multiline))
    if not multiline_files:
        return df.select(columns)
    is_multiline_file = F.col("_metadata.file_name").isin(multiline_files)
    multiline_df = _read(spark, path, source_schema, multiline=True).filter(
        is_multiline_file
    )
    return (
        df.filter(~is_multiline_file)
        .select(columns)
        .union(multiline_df.select(columns))
    )


def sample_source_csv(
    spark: SparkSession, path: str, table: Table, downsample_factor: int
) -> tuple[DataFrame, bool]:
    """Return an approximate sample of source rows and whether any quoted value spans lines.

    Both come from a single scan, and only sampled lines are parsed. Malformed values become null.
    """
    sampled_line = F.when(F.rand(seed=0) * downsample_factor < 1, F.col("value")).alias(
        "line"
    )
    lines = spark.read.text(path).select(
        sampled_line, _has_open_quote().alias("is_open")
    )
    lines = materialize(lines.filter(F.col("line").isNotNull() | F.col("is_open")))
    fields = F.from_csv(
        "line", _schema_from_header(spark, path, table).toDDL(), {"escape": '"'}
    )
    sample = (
        lines.dropna(subset=["line"]).select(fields.alias("fields")).select("fields.*")
    )
    return sample, not lines.filter("is_open").isEmpty()


def _schema_from_header(spark: SparkSession, path: str, table: Table) -> StructType:
    header = read_header(spark, path)
    if not set(table.sent_columns) <= set(header) <= set(table.columns):
        raise ValueError(
            f"{path} has the columns {header}, but {table.name} has {table.columns}"
        )
    return StructType([table.schema[name] for name in header])


def _has_open_quote() -> Column:
    return F.col("value").contains('"') & (F.regexp_count("value", F.lit('"')) % 2 == 1)


def _files_with_line_breaks(spark: SparkSession, path: str) -> list[str]:
    lines = (
        spark.read.text(path).filter(_has_open_quote()).select("_metadata.file_name")
    )
    return lines.agg(F.collect_set("file_name")).first()[0]


def _read(
    spark: SparkSession, path: str, schema: StructType | None, multiline: bool
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return reader.csv(path, schema, multiLine=multiline)
