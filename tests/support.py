"""Helpers to build test tables and compare results with each other or with the reference SQL."""

import math
import os
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    CAMPAIGN_GOALS,
    DEPARTMENT_LEADS,
    LANDED_LINES,
    SOURCE_TABLES,
    Table,
)
from wardlight.sql_definitions import SqlDefinitions

TABLES = (*SOURCE_TABLES, CAMPAIGN_GOALS, DEPARTMENT_LEADS, LANDED_LINES)
SQL = SqlDefinitions()
TOLERANCE = 1e-9

Rows = Sequence[Mapping[str, object]]

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def data_folder(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return f"{folder}/{scale}"


def write_tables(folder: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write all tables and return the folder path. Tables not in `rows_by_table` are empty."""
    for table in TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def write_rows(path: Path, table: Table, rows: Rows) -> None:
    """Write rows to a Parquet file. Dates, timestamps and decimals can be passed as strings.

    Omitted columns default to null, except for a fact table's key, which defaults to a unique ID.
    """
    columns = {}
    for field in table.schema:
        parse = _PARSERS_BY_TYPE.get(field.dataType.typeName(), str)
        values = (row.get(field.name) for row in rows)
        columns[field.name] = [parse(v) if isinstance(v, str) else v for v in values]
    if table.date_column:
        columns[table.key] = [
            row.get(table.key, f"{path.stem}-{n}") for n, row in enumerate(rows)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, to_arrow_schema(table.schema)), path)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame with a DDL schema such as `name string, age int`."""
    return literal_rows(spark, rows, StructType.fromDDL(schema_ddl))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving Spark's row order."""
    records = df.toArrow().to_pylist()
    return [tuple(record[name] for name in columns or df.columns) for record in records]


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _values_match(got, wanted), f"{got} instead of {wanted}"


def assert_close_count(estimate: int, exact: int) -> None:
    """Assert that the estimate is within the sketch error bound: 5%, or 3 for small counts."""
    assert abs(estimate - exact) <= max(3, 0.05 * exact), f"{estimate} for {exact}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under the folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def _row_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float | list)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(got) is type(wanted) and got == wanted
