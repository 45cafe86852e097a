"""Tests for the command-line interface."""

import inspect
from functools import wraps

import pytest

from tests.rows import event
from tests.support import assert_matches_sql, write_rows
from wardlight import cli
from wardlight.sources.schemas import EVENTS, FACTS, LANDED_LINES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_options_supply_required_arguments(
    command, empty_tables, tmp_path, monkeypatch, capsys
):
    for table in (*FACTS, LANDED_LINES):
        (tmp_path / table.name).mkdir()
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out
    folders = dict.fromkeys(["--output", "--csv-folder", "--feed-folder"], tmp_path)
    folders["--source"] = empty_tables
    options = [
        f"{option}={folder}" for option, folder in folders.items() if option in usage
    ]

    def bind_only(**kwargs):
        inspect.signature(bind_only).bind(**kwargs)
        raise InterruptedError

    monkeypatch.setitem(cli.COMMANDS, command, wraps(cli.COMMANDS[command])(bind_only))
    with pytest.raises(InterruptedError):
        cli.main([command, *options])


def test_saves_measures_with_requested_grouping_and_filters(
    spark, awkward_tables, tmp_path
):
    command = (
        f"measures_any_context --source {awkward_tables} --save-under {tmp_path} "
        "--measures all_patients --by dim_patients.gender "
        "--where dim_patients.age=64 dim_patients.age=65"
    )
    cli.main(command.split())
    saved_df = spark.read.parquet(str(tmp_path / "measures_any_context"))
    expected_sql = """
        SELECT gender, count(*) AS all_patients
        FROM dim_patients WHERE age IN (64, 65) GROUP BY gender"""
    assert_matches_sql(saved_df, awkward_tables, expected_sql)


def test_skipped_extract_returns_nonzero_exit_code(empty_tables, tmp_path):
    options = [
        f"--source={empty_tables}",
        f"--output={tmp_path}",
        f"--sql-folder={tmp_path}",
    ]
    (tmp_path / "good.sql").write_text("SELECT 1 AS one")
    assert cli.main(["kpi_extracts_publish", *options]) == 0
    (tmp_path / "bad.sql").write_text("SELEC 1")
    assert cli.main(["kpi_extracts_publish", *options]) == 1


def test_streaming_job_processes_available_data_and_terminates(tmp_path, capsys):
    write_rows(
        tmp_path / EVENTS.name / "first.parquet", EVENTS, [event("a", "2024-05-17")]
    )
    cli.main(
        [
            "start_monthly_activity",
            f"--feed-folder={tmp_path}",
            f"--output={tmp_path}/live",
        ]
    )
    assert "2024-05-17" in capsys.readouterr().out


def test_report_applies_global_dashboard_filters(spark, awkward_tables, tmp_path):
    options = [
        f"--source={awkward_tables}",
        f"--save-under={tmp_path}",
        "--regions=Valley",
    ]
    cli.main(["measures_campaigns", *options])
    report_df = spark.read.parquet(str(tmp_path / "measures_campaigns"))
    expected_sql = """
        SELECT count(DISTINCT response_id) AS touches
        FROM fact_campaign_responses JOIN dim_patients USING (patient_id) WHERE region = 'Valley'"""
    total_df = report_df.selectExpr("sum(campaign_touches) AS touches")
    assert_matches_sql(total_df, awkward_tables, expected_sql)
