"""Tests for the main jobs' outputs, including a worked example of the manager summary."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from fleetroll.config import CORRECTED
from fleetroll.domain.sheet import LABEL_COLUMNS
from fleetroll.operators.columns import MissingColumnsError
from fleetroll.plans import (
    list_export,
    manager_analytics,
    manager_summary,
    sheet_import,
    vessel_detail,
)
from fleetroll.quality.register import validate_register
from fleetroll.sources.database import DatabaseTable, get_jdbc_url
from fleetroll.sources.tables import ParquetTable
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset, frame, write_tables
from tests.support.outputs import read_csv_folder, stopped_before_finishing
from tests.support.workbooks import build_workbook

EXAMPLE_COLUMNS = [
    "imo_no",
    "manager_name",
    "manager_country",
    "ship_type",
    "class1",
    "status",
    "cob",
    "enrol_fee",
]
EXAMPLE_DETAIL_ROWS = [
    (1, "A", "X", "Ferry", "LR", "Active", "Korea", 100),
    (1, "A", "X", "Ferry", "LR", "Active", "Korea", 100),
    (2, "A", "X", "Ferry", "LR", "Contract sent", "Japan", 50),
    (3, "A", "Y", "Gas", "LR", "Contract sent", "Japan", 70),
    (4, "B", "X", "OSV", "NK", "Contract sent", "Japan", 30),
    (5, "C", "X", "Yacht", "LR", None, "Korea", 10),
    (6, "D", "X", None, "LR", "Contract sent", "Korea", 20),
    (7, "D", None, "Ferry", "AB", "Active", "Korea", 5),
    (8, "E", "X", None, None, "Active", "Japan", 5),
]

SHEET = [
    [
        "Technical.Manager",
        "LR Region",
        "ClassGroup",
        "Approx. Enrol Fee Â£",
        "GT",
        "LBP",
        "Ship Name",
    ],
    ["A  Line", "East", "LR", 100, 5, 1.5, None],
    [" A Line", "East", "NK", None, 6, 2, "TBN"],
]


@pytest.fixture
def worked_detail(spark):
    return frame(
        spark,
        "office_detail",
        [dict(zip(EXAMPLE_COLUMNS, row), area="Z") for row in EXAMPLE_DETAIL_ROWS],
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/good.xlsx").write_bytes(build_workbook({"Market": SHEET}))
    (tmp_path / "inbox/misnamed.xlsx").write_bytes(build_workbook({"market": SHEET}))
    return str(tmp_path / "inbox")


def get_summary_columns(summary_df, columns):
    table = summary_df.orderBy("manager_name", "manager_country").toArrow()
    return {name: table[name].to_pylist() for name in columns}


def test_summary_matches_worked_example(worked_detail):
    expected = {
        "manager_name": ["A", "A", "B", "C", "D"],
        "fleet_total": [3, 1, 1, 0, None],
        "csi": [2, 0, 0, 1, 0],
        "not_csi_lr": [1, 1, 0, 0, 1],
        "enrol_lr_missing": [400, 0, 0, 10, 0],
        "cpe_lr_missing": [400, 0, 0, 0, 0],
        "jcob_ship_missing": [1, 0, 0, 0, 0],
        "all_csi": ["n", "n", "n", "y", "n"],
        "enrol_lr_ship": [50, 70, 0, 0, 20],
        "jcob_lr_ship": [1, 1, 0, 0, 0],
        "no_lr_client": [0, 0, 0, 0, 0],
        "jcob_lr_client": [0, 0, 1, 0, 0],
    }
    assert (
        get_summary_columns(manager_summary.manager_summary(worked_detail), expected)
        == expected
    )


def test_corrected_summary_matches_worked_example(worked_detail):
    expected = {
        "fleet_total": [3, 1, 1, 1, None],
        "enrol_lr_missing": [200, 0, 0, 10, 0],
        "all_lr": ["y", "y", "n", "y", "y"],
        "cpe_lr_client": [0, 0, 30, 0, 0],
    }
    assert (
        get_summary_columns(
            manager_summary.manager_summary(worked_detail, CORRECTED), expected
        )
        == expected
    )


def test_summary_csv_is_sorted_across_files_and_overwritten(
    spark, small, tmp_path, many_partitions
):
    for _ in range(2):
        summary_df = manager_summary.run(
            spark, small.paths["office_detail"], str(tmp_path)
        )
    header, rows = read_csv_folder(tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 1 and len(header) == 43
    assert [row[:3] for row in rows] == sorted(
        list(row[:3]) for row in summary_df.collect()
    )


def test_summary_accepts_detail_csv_with_office_headers(spark, tmp_path):
    header = "Technical Manager Name,Technical Manager Country of Domicile,Area,Ship Type,Class1,COB,Status,Enrol Fee"
    ship = 'A,X,"Isles, Capes",Ferry,LR,NA,,100.0'
    (tmp_path / "detail.csv").write_text(
        f"{header},Yard No.\n{ship},1\n{ship},1\n{ship},2\n"
    )
    (row,) = manager_summary.run(
        spark, str(tmp_path / "detail.csv"), str(tmp_path / "summary")
    ).collect()
    assert (row.area, row.csi, row.enrol_lr_missing) == ("Isles, Capes", 3, 500)


def test_summary_sums_decimal_fees_before_truncating_and_quarantines_invalid_input(
    spark, tmp_path
):
    fees = {
        "A": ["5000.00", "1250.50", "0.75", "TBC", "1,2"],
        "B": ["0.2499999999", "0.2499999999"],
        "C": ["-15e-1"],
    }
    header = "manager_name,manager_country,area,ship_type,class1,cob,status,enrol_fee\n"
    lines = [f"{name},X,Y,Ferry,LR,,,{fee}\n" for name in fees for fee in fees[name]]
    (tmp_path / "detail.csv").write_text("".join([header, *lines]))
    summary_df = manager_summary.run(
        spark, f"{tmp_path}/detail.csv", f"{tmp_path}/out", quarantine=f"{tmp_path}/bad"
    )
    expected = [("A", 4, 6251), ("B", 2, 0), ("C", 1, -1)]
    assert_same_rows(
        summary_df.select("manager_name", "csi", "enrol_lr_missing"), expected
    )
    record, cell = (
        ParquetTable(spark, f"{tmp_path}/bad/{kind}").read().first()
        for kind in ("records", "cells")
    )
    assert (record.record.strip(), record.reason) == (
        "A,X,Y,Ferry,LR,,,1,2",
        "record_too_long",
    )
    assert (
        record.file_name.endswith("detail.csv")
        and cell.cells.enrol_fee == "TBC"
        and "enrol_fee" in cell.reason
    )


def test_pivot_limit_applies_per_list(spark, tmp_path, settings):
    settings({"spark.sql.pivotMaxValues": "2"})
    body = json.dumps({"value": [{"id": "1", "fields": {"A": "a", "B": "b"}}]})
    pages = [{"list_name": name, "body": body} for name in ("first", "second", "")]
    source = Dataset(
        spark, write_tables(tmp_path / "data", {"list_pages": pages})
    ).paths["list_pages"]
    assert list_export.run(spark, source, str(tmp_path / "out")).count() == 9


def test_vessel_detail_raises_on_missing_column_before_writing(spark, small, tmp_path):
    sources = {**small.paths, "case_summary": small.paths["model_list"]}
    with pytest.raises(MissingColumnsError, match="note_flag"):
        vessel_detail.run(spark, sources, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_vessel_detail_accepts_explicit_sister_keys(spark, small):
    sources = vessel_detail.DetailSources.read(spark, small.paths)
    keys_df = sources.ship_register.where("cob = 'Japan'").select("imo_no")
    detail_rows = vessel_detail.vessel_detail(
        sources, CORRECTED, sister_keys=keys_df
    ).collect()
    sister_imos = {imo_no for (imo_no,) in keys_df.collect()}
    assert {
        (row.imo_no in sister_imos, row.enrolled_sister) for row in detail_rows
    } == {(True, "Y"), (False, "N")}


def test_analytics_writes_wide_format_to_csv_and_table(spark, tmp_path):
    cells = [
        ("B", "gas", "0", " 100 "),
        ("B", "Gas", "LR", "0"),
        ("B", "0", None, "TBC"),
        ("A", None, "LR", "1,000"),
    ]
    columns = [
        "technical_manager",
        "ship_type_profile_main",
        "classgroup",
        "approx_enrol_fee",
    ]
    rows = [
        dict(zip(columns, row), tech_manager_domicile="X", lr_region="Y")
        for row in cells
    ]
    source = Dataset(
        spark, write_tables(tmp_path / "data", {"sheet_rows": rows})
    ).paths["sheet_rows"]
    for _ in range(2):
        manager_analytics.run(
            spark, source, str(tmp_path / "csv"), str(tmp_path / "table")
        )

    header, csv_rows = read_csv_folder(tmp_path / "csv")
    assert header[3:9] == ["0_ship", "Gas", "gas", "0_class", "LR", "fleet_total"]
    assert [",".join(row) for row in csv_rows] == [
        "A,X,Y,0,0,0,0,1,,1,1,0.0,",
        "B,X,Y,1,1,1,1,1,3,2,2,100.0,50.0",
    ]
    table_df = ParquetTable(spark, str(tmp_path / "table")).read()
    assert table_df.count() == 4 and table_df.dtypes[-1] == (
        "whole_fleet_cpe",
        "decimal(10,2)",
    )


@pytest.mark.parametrize(
    ("money", "too_large"), [("decimal(10,2)", [1e8, 1e36]), ("decimal(20,2)", [1e36])]
)
def test_decimal_overflow_preserves_schema_and_records_original_amounts(
    spark, tmp_path, money, too_large
):
    fees = [1.0, 1e8, 1e36]
    for fee in fees:
        row = dict.fromkeys(LABEL_COLUMNS, "x") | {
            "technical_manager": str(fee),
            "approx_enrol_fee": str(fee),
        }
        source = Dataset(
            spark, write_tables(tmp_path / str(fee), {"sheet_rows": [row]})
        ).paths["sheet_rows"]
        manager_analytics.run(
            spark, source, str(tmp_path / "csv"), str(tmp_path / "table"), money=money
        )
        table_df = ParquetTable(spark, str(tmp_path / "table")).read()
        assert table_df.dtypes[-2:] == [
            ("whole_fleet_total_enrol_fee", money),
            ("whole_fleet_cpe", money),
        ]
        assert float(read_csv_folder(tmp_path / "csv")[1][0][-2]) == fee
    stored_totals = {
        row.technical_manager: row.whole_fleet_total_enrol_fee
        for row in table_df.collect()
    }
    assert stored_totals == {
        str(fee): None if fee in too_large else fee for fee in fees
    }
    overflow_df = ParquetTable(spark, str(tmp_path / "csv_oversized")).read()
    expected = [(str(fee), fee, f"exceeds {money.upper()}") for fee in too_large] * 2
    assert_same_rows(
        overflow_df.select("technical_manager", "amount", "reason"), expected
    )


def test_widening_numeric_columns_to_string_restores_original_text(spark, tmp_path):
    def import_workbook(file_name, *rows):
        (tmp_path / file_name).write_bytes(
            build_workbook({"Market": [["IMO No", "Ship Name"], *rows]})
        )
        sheet_import.run(
            spark, str(tmp_path / file_name), str(tmp_path / "sheet"), "Market"
        )
        return (
            ParquetTable(spark, str(tmp_path / "sheet"))
            .read()
            .select("imo_no", "ship_name")
        )

    numeric_rows = [("19856749.0", "007"), ("9856749", "8")]
    assert_same_rows(
        import_workbook("a.xlsx", *numeric_rows), [(19856749.0, 7), (9856749.0, 8)]
    )
    with stopped_before_finishing("sheet/00000002"):
        import_workbook("b.xlsx", ("TBC", "TBN"))
    assert_same_rows(
        import_workbook("c.xlsx", ("1e3", "+09")),
        [*numeric_rows, ("TBC", "TBN"), ("1e3", "+09")],
    )


def test_import_casts_declared_timestamp_and_boolean_columns(spark, tmp_path):
    cells = [
        ["GT", "Surveyed", "Laid Up"],
        [1, 45292.5, 1],
        [2, "soon", 0],
        [3, None, None],
    ]
    (tmp_path / "a.xlsx").write_bytes(build_workbook({"Market": cells}))
    options = {"all_columns": True, "timestamps": ["surveyed"], "booleans": ["laid_up"]}
    sheet_import.run(
        spark,
        str(tmp_path / "a.xlsx"),
        f"{tmp_path}/sheet",
        "Market",
        [],
        f"{tmp_path}/bad",
        **options,
    )
    stored_df = (
        ParquetTable(spark, f"{tmp_path}/sheet")
        .read()
        .select("gt", "surveyed", "laid_up")
    )
    assert_same_rows(
        stored_df,
        [(1, datetime(2024, 1, 1, 12), True), (2, None, False), (3, None, None)],
    )
    assert (
        ParquetTable(spark, f"{tmp_path}/bad/cells").read().first().cells.surveyed
        == "soon"
    )


@pytest.mark.parametrize(
    ("keys", "stored_rows", "name_type"),
    [((), 4, "string"), (("technical_manager", "lr_region"), 1, "int")],
)
def test_repeated_import_appends_or_deduplicates_by_key(
    spark, inbox, tmp_path, keys, stored_rows, name_type
):
    for _ in range(2):
        sheet_import.run(
            spark,
            inbox,
            str(tmp_path / "sheet"),
            "Market",
            keys,
            str(tmp_path / "rejected"),
        )
    stored_df = ParquetTable(spark, str(tmp_path / "sheet")).read()
    assert (
        stored_df.count() == stored_rows
        and stored_df.where("classgroup = 'LR'").count() > 0
    )
    assert [
        dtype for _, dtype in stored_df.select("gt", "lbp", "ship_name").dtypes
    ] == ["int", "double", name_type]
    (rejected,) = ParquetTable(spark, str(tmp_path / "rejected")).read().collect()
    assert (
        rejected.file_name.endswith("misnamed.xlsx")
        and rejected.reason == "tab_missing"
    )


def test_undeclared_columns_can_be_imported(spark, inbox, tmp_path):
    other_sheet = [["Flag.State ", "Row No", "LR REGION"], [" Far  Isle", 3, "West"]]
    Path(inbox, "other.xlsx").write_bytes(build_workbook({"Market": other_sheet}))
    sheet_import.run(
        spark,
        inbox,
        str(tmp_path / "sheet"),
        "Market",
        keys=["flag.state"],
        all_columns=True,
    )
    stored_df = ParquetTable(spark, str(tmp_path / "sheet")).read()
    expected = [("West", "Far Isle", 3), ("East", "0", 0)]
    assert_same_rows(
        stored_df.select("lr_region", "`flag.state`", "row_no_2"), expected
    )


def test_empty_import_creates_no_table(spark, inbox, tmp_path):
    assert sheet_import.run(
        spark, inbox, str(tmp_path / "sheet"), "No such tab"
    ).isEmpty()
    assert not (tmp_path / "sheet").exists()


def test_import_and_analytics_over_jdbc(spark, inbox, tmp_path):
    url = get_jdbc_url(spark)
    sheet_import.run(spark, inbox, "sheet", "Market", database_url=url)
    manager_analytics.run(spark, "sheet", str(tmp_path / "csv"), "analytics", url)
    analytics_df = DatabaseTable(spark, url, "analytics").read()
    assert_same_rows(analytics_df, [("A Line", "0", "East", 2, 1, 1, 2, 2, 2, 100, 50)])


def test_list_export_reads_directory_of_json_pages(spark, tmp_path):
    items = [
        {"id": "7", "fields": {"Ship_x0020_Name": " N ", "Edit": "", "ID": 1}},
        {"id": "8", "fields": {"A": "x"}},
    ]
    (tmp_path / "pages").mkdir()
    for name, body in {"first": {"value": items}, "second": {"error": "busy"}}.items():
        (tmp_path / "pages" / f"{name}.json").write_text(json.dumps(body, indent=2))
    list_export.run(spark, str(tmp_path / "pages"), str(tmp_path / "out"), "ships")
    header, rows = read_csv_folder(tmp_path / "out/list-ships")
    assert (header, sorted(rows)) == (
        ["id", "A", "ID", "Ship_Name"],
        [["7", "", "1", " N "], ["8", "x", "", ""]],
    )
    assert (
        ParquetTable(spark, str(tmp_path / "out/unusable_pages")).read().first().reason
        == "error"
    )


def test_list_export_writes_nothing_for_empty_list(spark, small, tmp_path):
    list_export.run(
        spark, small.paths["list_pages"], str(tmp_path / "out"), "no such list"
    )
    assert not (tmp_path / "out").exists()


def test_validation_accepts_or_rejects_every_row(spark, small, tmp_path):
    register_df = small.frame("ship_register")
    rejected_df = validate_register(register_df, str(tmp_path)).drop("broken_rules")
    assert_same_rows(
        ParquetTable(spark, str(tmp_path / "accepted")).read().union(rejected_df),
        register_df,
    )
