"""End-to-end CLI tests, from raw source files to final reports."""

import csv
import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from fleetroll import cli
from fleetroll.layouts import TABLES
from fleetroll.registry import sql_definitions
from fleetroll.sources.tables import UpsertTable, ParquetTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.outputs import read_csv_folder
from tests.support.workbooks import build_workbook

SQL_DEFINITIONS = sql_definitions()


@pytest.fixture
def fleetroll(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_builds_summary_from_workbook_and_csv_sources(fleetroll, small, tmp_path):
    def get_rows_with_header(table):
        header = [
            field.headers[0].replace("*", "CLASS ") for field in TABLES[table].fields
        ]
        return [header, *(list(row.values()) for row in small.rows(table))]

    sources = {"ship_register": tmp_path / "register 26 09.xlsx"}
    sources["ship_register"].write_bytes(
        build_workbook({"Ships": get_rows_with_header("ship_register")})
    )
    for table in (
        "fleet_list",
        "case_summary",
        "country_areas",
        "model_list",
        "ship_types",
    ):
        sources[table] = tmp_path / f"{table} (Export).csv"
        with open(
            sources[table], "w", newline="", encoding=TABLES[table].encoding
        ) as file:
            csv.writer(file).writerows(get_rows_with_header(table))

    source_args = [f"{table}={path}" for table, path in sources.items()]
    fleetroll(
        "vessel-detail",
        "--sources",
        *source_args,
        "--target",
        tmp_path / "detail",
        "--profile",
        "classic",
    )
    fleetroll(
        "manager-summary",
        "--source",
        tmp_path / "detail",
        "--target",
        tmp_path / "summary",
    )
    sql_rows = collect_rows(small.sql(SQL_DEFINITIONS["sources_to_summary"]))
    expected = [["" if cell is None else str(cell) for cell in row] for row in sql_rows]
    assert read_csv_folder(tmp_path / "summary")[1] == sorted(expected)


def test_runs_query_by_name_and_rejects_unknown_name(fleetroll, spark, small, tmp_path):
    fleetroll(
        "query",
        "--name",
        "manager_cohorts",
        "--data-dir",
        small.folder,
        "--target",
        tmp_path,
    )
    assert_same_rows(
        ParquetTable(spark, str(tmp_path)).read(),
        small.sql(SQL_DEFINITIONS["manager_cohorts"]),
    )
    with pytest.raises(SystemExit, match="no query"):
        fleetroll("query", "--name", "nothing", "--data-dir", small.folder)


def test_stream_ingests_files_added_between_runs(fleetroll, spark, small, tmp_path):
    for year in (2025, 2024):
        changes_df = small.frame("fleet_changes").where(f"year(changed_at) >= {year}")
        changes_df.write.parquet(str(tmp_path / "inbox"), "append")
        fleetroll(
            "stream-fleet-status",
            "--fleet-changes",
            tmp_path / "inbox",
            "--target",
            tmp_path / "live",
        )
    status_df = UpsertTable(spark, str(tmp_path / "live/status"), ["lr_no"]).read()
    assert_same_rows(status_df, small.sql(SQL_DEFINITIONS["stream_fleet_status"]))


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_has_help_and_known_input_tables(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: fleetroll {command}" in capsys.readouterr().out
    parameters = inspect.signature(cli.JOBS[command], eval_str=True).parameters.values()
    assert all(
        parameter.name in TABLES
        for parameter in parameters
        if parameter.annotation is DataFrame
    )
