"""Helpers for building small DataFrames and arrays from literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Inline a few rows in the query plan. Unlike `createDataFrame`, this starts no Python workers
    and lets the optimizer see that the DataFrame is small."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, schema))
    )


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    values_json = json.dumps(list(values), default=str)
    return F.from_json(
        F.lit(values_json), ArrayType(element_type), {"mode": "FAILFAST"}
    )
