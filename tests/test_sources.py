"""Tests for reading raw source files and for the shared working directory."""

import csv
import io
import zipfile
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest

from fleetroll import layouts
from fleetroll.ingest.files import load_fleet_files, load_register_workbooks
from fleetroll.operators.columns import MissingColumnsError
from fleetroll.sources.catalog import read_deliveries, read_source
from fleetroll.sources.csv_files import scan_csv, write_csv
from fleetroll.sources.list_pages import parse_pages
from fleetroll.sources.tables import ParquetTable
from fleetroll.sources.xlsx import ROWS_PER_PART
from fleetroll.workspace import materialize, shared_root
from tests.support.compare import assert_same_rows
from tests.support.datasets import frame
from tests.support.workbooks import ERROR_CELL, build_workbook


def test_reads_csv_with_source_headers_and_encoding(spark, tmp_path):
    content = 'Area,Technical Manager Country of Domicile\r\n"Isles, ""Inner""", Côte\r\nNA,N/A \r\n'
    (tmp_path / "areas.csv").write_bytes(content.encode("iso-8859-1"))
    df = read_source(spark, str(tmp_path / "areas.csv"), layouts.COUNTRY_AREAS)
    assert_same_rows(df, [(" Côte", 'Isles, "Inner"'), ("N/A ", None)])


def test_scan_csv_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('"\x00,\\\r\n a', repeat=length)
    ]
    rows = [(text, "x", text) for text in texts]
    for name, line_end in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("a", "b", "c"), *rows, ("short",)]
            )
    assert_same_rows(scan_csv(spark, str(tmp_path)), [*rows, ("short", None, None)] * 2)


def test_scan_csv_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,text\nNA,1,1\n2,2.5,two\n", "utf-8-sig")
    df = scan_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("text", "string")]


def test_write_csv_can_skip_empty_dataframe(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "out"), skip_empty=True)
    assert not (tmp_path / "out").exists()


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="budget.csv"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "budget.csv").read_text() == "keep me"


def test_rejects_source_missing_required_column(spark, tmp_path):
    (tmp_path / "types.csv").write_text("Type detail\nTug\n")
    with pytest.raises(
        MissingColumnsError, match="ship_types lacks the required columns: ship_type"
    ):
        read_source(spark, str(tmp_path), layouts.SHIP_TYPES)


def test_reads_workbooks_with_dates_and_error_cells(spark, tmp_path):
    rows = [
        ["Last Updated", "LRNo", "Model Ref"],
        [45292.5, "12.0", ERROR_CELL],
        [],
        ["2024-02-01T08:00:00Z", 13, 7],
    ]
    (tmp_path / "models.xlsx").write_bytes(build_workbook({"Models": rows}))
    expected = [
        (12, None, datetime(2024, 1, 1, 12)),
        (13, "7", datetime(2024, 2, 1, 8)),
    ]
    assert_same_rows(read_source(spark, str(tmp_path), layouts.MODEL_LIST), expected)

    # Synthetic workbook, deliberately truncated.
    (tmp_path / "cut.xlsx").write_bytes(build_workbook({"Models": rows})[:200])
    with pytest.raises(ValueError, match="cut.xlsx .* unreadable"):
        read_source(spark, str(tmp_path), layouts.MODEL_LIST)


def test_reads_large_files_and_long_fields_without_truncation(spark, tmp_path):
    imo_numbers = range(2 * ROWS_PER_PART + 1)
    long_remark = 'a "b",\r\n' * 30_000
    for feed in ("fleet", "register"):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    (tmp_path / "inbox/register/a.xlsx").write_bytes(
        build_workbook({"Ships": [["IMO No"], *([n] for n in imo_numbers)]})
    )
    with open(tmp_path / "inbox/fleet/a.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ["LRNo", "Remarks"],
                *([n] for n in imo_numbers),
                [7, long_remark],
                [1, 2, 3],
            ]
        )

    files = read_deliveries(spark, str(tmp_path / "inbox"))
    register_df = load_register_workbooks(files, str(tmp_path / "register"))
    assert_same_rows(
        register_df.select("row_no", "imo_no"), [(n + 2, n) for n in imo_numbers]
    )
    fleet_df = load_fleet_files(files, str(tmp_path / "fleet"))
    assert_same_rows(
        fleet_df.select("imo_no", "remarks"),
        [*((n, None) for n in imo_numbers), (7, long_remark)],
    )
    quarantine_df = ParquetTable(spark, str(tmp_path / "fleet/quarantine")).read()
    rejected_row = ("record_too_long", len(imo_numbers) + 3, ["1", "2", "3"])
    assert_same_rows(quarantine_df.select("reason", "row_no", "cells"), [rejected_row])


def test_truncated_worksheet_is_not_partially_loaded(spark, tmp_path):
    # Synthetic workbook with a valid ZIP archive but a deliberately truncated worksheet.
    source_zip = zipfile.ZipFile(
        io.BytesIO(
            build_workbook(
                {"Ships": [["IMO No"], *([n] for n in range(3 * ROWS_PER_PART))]}
            )
        )
    )
    with zipfile.ZipFile(tmp_path / "cut.xlsx", "w") as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(
                name,
                (
                    source_zip.read(name)[:-50]
                    if "worksheets" in name
                    else source_zip.read(name)
                ),
            )
    files = read_deliveries(spark, str(tmp_path / "cut.xlsx"), "register")
    assert load_register_workbooks(files, str(tmp_path / "out")).isEmpty()
    assert (
        ParquetTable(spark, str(tmp_path / "out/quarantine")).read().first().reason
        == "unreadable"
    )


def test_classifies_pages_using_strict_json_parsing(spark):
    # Synthetic responses, most of them deliberately invalid.
    bodies_by_state = {
        "usable": [
            '{"value": []}',
            ' {"value": [1, null], "value": [{}], "error": 1}\n',
        ],
        "error": [
            "{}",
            '{"value": null}',
            '{"value": "[]"}',
            '{"value": {"value": []}}',
            '{"Value": []}',
        ],
        "malformed": [
            *[
                None,
                "",
                "null",
                "7",
                "<html>",
                '[{"value": []}]',
                '{"value": [{"id": 1}',
                "{'value': []}",
            ],
            *[
                '{"value": []} x',
                '{"value": []}]}',
                '{"value": []}, {}',
                '{"value": [NaN]}',
                '{"value": [1,]}',
            ],
            *[
                '{"value": ["a\nb"]}',
                '{"value": [], "@odata.nextLink": NaN}',
                '{"value": [], "a": 01}',
            ],
        ],
    }
    cases = [
        (body, state) for state in bodies_by_state for body in bodies_by_state[state]
    ]
    pages = frame(
        spark, "list_pages", [(body, repr(body)) for body, _ in cases], ["body", "url"]
    )
    assert_same_rows(
        parse_pages(pages).select("url", "page_state"),
        [(repr(body), state) for body, state in cases],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
