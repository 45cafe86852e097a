"""Hadoop file system utilities and the checkpoint directory shared by executors."""

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardlight.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """Return the durable checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlight-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a unique path under the shared directory."""
    return output or f"{shared_folder(spark)}/wardlight-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation when a plan reuses them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a full overwrite and a success marker in any session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "STATIC")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` with `rows` and read it back."""
    overwrite_writer(rows).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the success marker of a completed write."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return file_system.exists(marker)


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subdirectories that contain a success marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no public accessor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
