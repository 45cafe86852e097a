"""Build the dashboard's JSON document from the extracts and publish it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.extracts import EXTRACTS
from wardlight.operators.together import run_concurrently
from wardlight.plans.dashboard.document import (
    DOCUMENT_INPUTS,
    dashboard_document,
    flatten_document,
)
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import output_folder, overwrite_writer
from wardlight.sources.star import Source, open_star

DOCUMENT_NAME = "dashboard_document"


def dashboard_document_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Publish the dashboard's input extracts, then its JSON document.

    Returns the written document flattened to paths and values, for comparison between runs.
    """
    star = open_star(spark, source)
    folder = output_folder(spark, output)
    write_tasks = [
        partial(EXTRACTS[name].publish, star, calendar, folder)
        for name in DOCUMENT_INPUTS
    ]
    run_concurrently(spark, write_tasks)
    return flatten_document(write_document(spark, folder, folder))


def write_document(spark: SparkSession, extracts_folder: str, output: str) -> DataFrame:
    """Write the document as a single JSON file, preserving null fields, and read it back."""
    extracts = {
        name: EXTRACTS[name].read(spark, extracts_folder) for name in DOCUMENT_INPUTS
    }
    document = dashboard_document(extracts)
    path = f"{output}/{DOCUMENT_NAME}"
    overwrite_writer(document).json(path, ignoreNullFields=False)
    return spark.read.json(path, document.schema, mode="FAILFAST")
