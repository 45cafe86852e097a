"""Resumable full refresh pipeline, from source files to the dashboard."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs.analytics import METRICS_SCHEMA, publish_models
from wardlight.jobs.dashboard import DOCUMENT_NAME, write_document
from wardlight.jobs.extracts import (
    SCORES_EXTRACT,
    engagement_scores_publish,
    get_failed_extracts,
    kpi_extracts_publish,
)
from wardlight.jobs.warehouse import load_warehouse, source_path
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import read_csv
from wardlight.sources.folders import (
    materialize,
    read_metadata_file,
    write_metadata_file,
)
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    INT,
    LONG,
    PATIENTS,
    SCORES,
    SOURCE_TABLES,
    TEXT,
    schema_of,
)
from wardlight.sources.star import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = schema_of(
    stage_no=INT, stage=TEXT, output_name=TEXT, row_count=LONG, written_in_run=INT
)


@dataclass(frozen=True)
class RefreshContext:
    """Input settings and output paths shared by the stages of a refresh."""

    spark: SparkSession
    csv_folder: str
    output: str
    calendar: Calendar
    multiline: bool | None = None

    @property
    def warehouse(self) -> str:
        return f"{self.output}/warehouse"

    @property
    def analytics(self) -> str:
        return f"{self.output}/analytics"

    @property
    def extracts(self) -> str:
        return f"{self.output}/extracts"


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes its outputs and returns their row counts from storage."""

    name: str
    run: Callable[[RefreshContext], dict[str, int]]


@dataclass(frozen=True)
class _StageAttempt:
    """The state of a stage's latest attempt. `row_counts` is set only on completion.

    `built_on` identifies the upstream input: the input signature for the first stage, otherwise
    the previous stage's `attempt` ID. Rerunning a stage therefore invalidates all downstream stages.
    """

    run: int
    attempt: str
    built_on: str
    row_counts: dict[str, int] | None = None


def _run_warehouse_stage(refresh: RefreshContext) -> dict[str, int]:
    load_summary = load_warehouse(
        refresh.spark,
        refresh.csv_folder,
        refresh.warehouse,
        refresh.calendar,
        refresh.multiline,
    )
    return dict(load_summary.select("table_name", "rows_loaded").collect())


def _run_extracts_stage(refresh: RefreshContext) -> dict[str, int]:
    status_df = kpi_extracts_publish(
        refresh.spark, refresh.warehouse, refresh.extracts, refresh.calendar
    )
    if errors := get_failed_extracts(status_df):
        raise RuntimeError(f"some extracts were not published: {errors}")
    return dict(status_df.select("extract_name", "row_count").collect())


def _run_scores_stage(refresh: RefreshContext) -> dict[str, int]:
    scores = engagement_scores_publish(
        refresh.spark, refresh.warehouse, refresh.extracts, refresh.calendar.end
    )
    return {SCORES.name: scores.count()}


def _run_analytics_stage(refresh: RefreshContext) -> dict[str, int]:
    warehouse = Warehouse.latest(refresh.spark, refresh.warehouse)
    primary_departments = warehouse.read(PATIENTS).select(
        "patient_id", "primary_department_id"
    )
    scores = SCORES_EXTRACT.read(refresh.spark, refresh.extracts).join(
        primary_departments, "patient_id", "left"
    )
    outputs = publish_models(
        warehouse, materialize(scores), refresh.calendar, refresh.analytics
    )
    return {name: df.count() for name, df in outputs.items()}


def _run_dashboard_stage(refresh: RefreshContext) -> dict[str, int]:
    return {
        DOCUMENT_NAME: write_document(
            refresh.spark, refresh.extracts, refresh.output
        ).count()
    }


STAGES = (
    Stage("warehouse", _run_warehouse_stage),
    Stage("extracts", _run_extracts_stage),
    Stage("scores", _run_scores_stage),
    Stage("analytics", _run_analytics_stage),
    Stage("dashboard", _run_dashboard_stage),
)


def full_refresh(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    as_of: date = DEFAULT_AS_OF,
    start: date = DEFAULT_CALENDAR.start,
    stages: Sequence[Stage] = STAGES,
    analytics: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Build the warehouse, the KPI extracts, the scores and the dashboard document, in that order.

    Stages already completed for the same input files and dates are skipped; the rest are rerun
    from scratch. Returns one row per output with its row count and the run that wrote it.

    With `analytics`, both risk models, the re-engagement list and the metrics report are built
    before the dashboard, and each model's scores are listed with their holdout `roc_auc`.
    """
    refresh = RefreshContext(
        spark, csv_folder, output, Calendar(start, as_of), multiline
    )
    stages = [stage for stage in stages if analytics or stage.name != "analytics"]
    states = [_read_last_attempt(refresh, stage) for stage in stages]
    run_id = 1 + max((state.run for state in states if state), default=0)
    upstream_id = _input_signature(refresh)
    report_rows = []
    for stage_no, (stage, state) in enumerate(
        zip(stages, states, strict=True), start=1
    ):
        if state is None or state.row_counts is None or state.built_on != upstream_id:
            log.info("Running the %s stage", stage.name)
            state = _run_stage(
                refresh, stage, _StageAttempt(run_id, uuid.uuid4().hex, upstream_id)
            )
        else:
            log.info("Keeping the %s stage from run %d", stage.name, state.run)
        upstream_id = state.attempt
        for name, row_count in state.row_counts.items():
            report_rows.append((stage_no, stage.name, name, row_count, state.run))
    outputs = literal_rows(spark, report_rows, _REPORT_SCHEMA)
    return _with_roc_auc(refresh, outputs) if analytics else outputs


def _with_roc_auc(refresh: RefreshContext, outputs: DataFrame) -> DataFrame:
    metrics = read_csv(
        refresh.spark, f"{refresh.analytics}/model_metrics", METRICS_SCHEMA
    )
    auc_df = metrics.filter(F.col("metric") == "roc_auc").select(
        F.format_string("risk_%s_scores", "label").alias("output_name"),
        F.col("value").alias("roc_auc"),
    )
    return outputs.join(auc_df, "output_name", "left").select(
        *outputs.columns, "roc_auc"
    )


def _run_stage(
    refresh: RefreshContext, stage: Stage, attempt: _StageAttempt
) -> _StageAttempt:
    """Run a stage, marking it incomplete before any writes and complete only on success."""
    path = _attempt_path(refresh, stage)
    write_metadata_file(refresh.spark, path, json.dumps(asdict(attempt)))
    completed_attempt = replace(attempt, row_counts=stage.run(refresh))
    write_metadata_file(refresh.spark, path, json.dumps(asdict(completed_attempt)))
    return completed_attempt


def _read_last_attempt(refresh: RefreshContext, stage: Stage) -> _StageAttempt | None:
    """Return the last attempt, or None if there is none or an interruption truncated its file."""
    text = read_metadata_file(refresh.spark, _attempt_path(refresh, stage))
    try:
        return _StageAttempt(**json.loads(text)) if text else None
    except json.JSONDecodeError:
        return None


def _attempt_path(refresh: RefreshContext, stage: Stage) -> str:
    return f"{refresh.output}/progress/{stage.name}.json"


def _input_signature(refresh: RefreshContext) -> str:
    """Fingerprint the date range and each input file's path, size and mtime. No content is read."""
    paths = [source_path(refresh.csv_folder, table) for table in SOURCE_TABLES]
    files = refresh.spark.read.format("binaryFile").load(paths)
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{refresh.calendar.start}..{refresh.calendar.end} {digest}"
