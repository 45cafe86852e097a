"""End-to-end tests for the refresh pipeline: source CSV files, warehouse and dashboard."""

import re
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward_tables import generate_edge_case_rows
from tests.rows import event
from tests.support import (
    SQL,
    assert_matches_sql,
    connect_duckdb,
    get_file_mtimes,
    collect_rows,
    write_tables,
)
from wardlight import jobs
from wardlight.jobs.refresh import STAGES, Stage
from wardlight.plans.measures import Context, evaluate
from wardlight.sources.schemas import EVENTS, SOURCE_TABLES
from wardlight.sources.star import open_star


def write_source_files(tables, output_dir):
    """Export the tables with DuckDB's CSV writer to simulate an external source system."""
    output_dir.mkdir(exist_ok=True)
    with connect_duckdb(tables) as connection:
        for table in SOURCE_TABLES:
            connection.execute(f"COPY {table.name} TO '{output_dir}/{table.name}.csv'")
    return str(output_dir)


@pytest.fixture
def sources(awkward_tables, tmp_path):
    return write_source_files(awkward_tables, tmp_path / "sources")


@pytest.fixture(scope="module")
def as_loaded(tmp_path_factory):
    """Expected edge-case tables after a CSV load, which reads empty strings as null."""
    rows_by_table = {
        table: [
            {name: value for name, value in row.items() if value != ""}
            for row in source_rows
        ]
        for table, source_rows in generate_edge_case_rows().items()
    }
    return write_tables(tmp_path_factory.mktemp("as_loaded"), rows_by_table)


def test_load_overwrites_warehouse_and_preserves_values(
    spark, sample_tables, as_loaded, sources, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    jobs.load_warehouse(
        spark, write_source_files(sample_tables, tmp_path / "earlier"), warehouse_dir
    )
    report = jobs.load_warehouse(spark, sources, warehouse_dir)
    assert_matches_sql(report, as_loaded, SQL["load_warehouse"])
    for table in SOURCE_TABLES:
        loaded_df = open_star(spark, warehouse_dir).read(table)
        assert_matches_sql(loaded_df, as_loaded, f"SELECT DISTINCT * FROM {table.name}")


def test_failed_load_does_not_expose_partial_data(spark, tmp_path):
    def load(n_events, is_broken=False):
        tables = write_tables(
            tmp_path / "tables", {EVENTS: [event("a", "2024-01-01")] * n_events}
        )
        source_dir = write_source_files(tables, tmp_path / "sources")
        with open(f"{source_dir}/fact_encounters.csv", "a") as file:
            file.write("v,,,,not a date,,\n" * is_broken)
        jobs.load_warehouse(spark, source_dir, warehouse_dir, multiline=False)

    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(Py4JJavaError):
        load(5, is_broken=True)
    with pytest.raises(FileNotFoundError, match="no load"):
        open_star(spark, warehouse_dir)
    load(1)
    load(2)
    with pytest.raises(Py4JJavaError):
        load(5, is_broken=True)
    assert open_star(spark, warehouse_dir).read(EVENTS).count() == 2


def test_load_deduplicates_conflicting_rows_by_key(spark, tmp_path):
    events = [
        event("a", day, event_id="e")
        for day in ("2024-01-01", "2024-02-01", "2024-01-01")
    ]
    source_dir = write_source_files(
        write_tables(tmp_path, {EVENTS: events}), tmp_path / "sources"
    )
    report = jobs.load_warehouse(spark, source_dir, str(tmp_path))
    assert (EVENTS.name, 3, 1, 2) in collect_rows(report)
    assert collect_rows(open_star(spark, tmp_path).read(EVENTS), "event_date") == [
        (date(2024, 2, 1),)
    ]


def test_resumed_refresh_does_not_retrain_models(spark, sources, tmp_path):
    def interrupt(_):
        raise InterruptedError

    interrupted_stages = [
        replace(s, run=interrupt) if s.name == "dashboard" else s for s in STAGES
    ]
    with pytest.raises(InterruptedError):
        jobs.full_refresh(
            spark, sources, str(tmp_path), stages=interrupted_stages, analytics=True
        )
    mtimes_before = get_file_mtimes(tmp_path / "analytics")
    report = jobs.full_refresh(spark, sources, str(tmp_path), analytics=True)
    assert get_file_mtimes(tmp_path / "analytics") == mtimes_before
    assert report.count() == 23
    assert collect_rows(report.where("written_in_run = 2"), "stage_no", "stage") == [
        (5, "dashboard")
    ]

    auc_by_output = dict(collect_rows(report.dropna(), "output_name", "roc_auc"))
    assert auc_by_output.keys() == {"risk_logistic_scores", "risk_forest_scores"}
    for name, auc in auc_by_output.items():
        holdout = (
            pq.read_table(tmp_path / "analytics" / name)
            .to_pandas()
            .query("split != 'train'")
        )
        disengaged_scores, active_scores = (
            holdout.risk[holdout.disengaged == label].to_numpy() for label in (1, 0)
        )
        assert auc == pytest.approx(
            (np.sign(disengaged_scores[:, None] - active_scores).mean() + 1) / 2
        )


def test_completed_stages_rerun_on_missing_checkpoint_or_changed_inputs(
    spark, sources, tmp_path
):
    stages = [
        Stage(name, lambda _, name=name: {name: 0})
        for name in ("first", "middle", "last")
    ]

    def run_refresh(**options):
        report = jobs.full_refresh(
            spark, sources, str(tmp_path), stages=stages, **options
        )
        return [run_number for (run_number,) in collect_rows(report, "written_in_run")]

    assert run_refresh() == run_refresh() == [1, 1, 1]
    (tmp_path / "progress/middle.json").unlink()
    assert run_refresh() == [1, 2, 2]
    (tmp_path / "sources/dim_departments.csv").write_text("a new delivery")
    assert run_refresh() == [3, 3, 3]
    assert run_refresh(as_of=date(2026, 1, 1)) == [4, 4, 4]
