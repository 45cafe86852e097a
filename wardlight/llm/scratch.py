"""Temporary storage for intermediate tables that survives executor loss and is deleted after use."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.folders import resolve_hadoop_path, output_folder


class ScratchDirectory:
    """A temporary directory on the cluster's shared storage, deleted when the `with` block exits.

    Any result needed after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = output_folder(spark, None)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def new_folder(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet, which is compressed and columnar, unlike a checkpoint."""
        path = self.new_folder()
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
