"""Test workbook and CSV ingestion queries against plain Python reference implementations on the same files."""

from contextlib import suppress
from zipfile import BadZipFile

from fleetroll.layouts import (
    COUNTRY_AREAS,
    MARKET_SHEET,
    SHIP_REGISTER,
    VESSEL_NUMBER_HEADERS,
)
from fleetroll.registry import sql_definitions
from tests.support import by_hand
from tests.support.compare import assert_same_rows, assert_same_table


def get_feed_files(dataset, feed):
    return [file for file in dataset.rows("landed_files") if file["feed"] == feed]


def sheet_rows(dataset):
    def normalize_header(name):
        return "_".join(name.lower().strip().split(" "))

    for file in get_feed_files(dataset, "sheet"):
        with suppress(BadZipFile, LookupError):
            header, rows = by_hand.sheet_records(file["file_bytes"], "Fleet detail")
            header = list(map(normalize_header, header))
            for row_no, row in rows.items():
                cells = [
                    by_hand.cell(header, row, normalize_header(field.headers[0]))
                    for field in MARKET_SHEET.fields
                ]
                yield file["file_id"], row_no, *cells


def get_imported_rows(dataset):
    return {
        tuple(" ".join((cell or "0").split()) for cell in row[2:])
        for row in sheet_rows(dataset)
    }


def register_rows(dataset):
    parsers = {
        "string": lambda text: text,
        "bigint": lambda text: by_hand.parse_vessel_number(text, "-?"),
    }
    for file in get_feed_files(dataset, "register"):
        with suppress(BadZipFile):
            header, rows = by_hand.sheet_records(file["file_bytes"])
            for row_no, row in rows.items() if "IMO No" in header else ():
                cells = [
                    parsers.get(field.type, by_hand.number)(
                        by_hand.cell(header, row, *field.headers)
                    )
                    for field in SHIP_REGISTER.fields
                ]
                yield {**file, "row_no": row_no, "imo_no": cells[0], "cells": cells}


def test_workbook_scan(dataset):
    assert_same_rows(dataset.query("workbook_scan"), sheet_rows(dataset))


def test_sheet_import(dataset):
    assert_same_rows(dataset.query("sheet_import"), get_imported_rows(dataset))


def test_workbooks_to_analytics(dataset):
    imported_rows = [
        dict(zip(MARKET_SHEET.columns, row)) for row in get_imported_rows(dataset)
    ]
    expected = dataset.sql(
        sql_definitions()["manager_analytics"], sheet_rows=imported_rows
    )
    assert_same_table(dataset.query("workbooks_to_analytics"), expected)


def test_register_workbook_load(dataset):
    expected = [
        (row["file_id"], row["row_no"], *row["cells"]) for row in register_rows(dataset)
    ]
    assert_same_rows(dataset.query("register_workbook_load"), expected)


def test_register_refresh(dataset):
    existing = by_hand.group_rows(dataset.rows("ship_register"), "imo_no")
    incoming = by_hand.group_rows(
        (row for row in register_rows(dataset) if row["imo_no"] is not None), "imo_no"
    )
    expected = [
        (*row.values(), "kept", None)
        for key in existing.keys() - incoming.keys()
        for row in existing[key]
    ]
    for key, rows in incoming.items():
        _, latest_file_id = max((row["landed_at"], row["file_id"]) for row in rows)
        outcome = "replaced" if key in existing else "added"
        expected += [
            (*row["cells"], outcome, latest_file_id)
            for row in rows
            if row["file_id"] == latest_file_id
        ]
    assert_same_rows(dataset.query("register_refresh"), expected)


def test_fleet_csv_load(dataset):
    text_columns = [
        "Ship Name",
        "Client Name",
        "Status",
        "Contract Signed Date",
        "Remarks",
    ]
    expected = []
    for file in get_feed_files(dataset, "fleet"):
        with suppress(UnicodeDecodeError):
            header, records = by_hand.csv_records(file["file_bytes"], "utf-8-sig")
            for record in records:
                if len(record) <= len(header) and set(header) & set(
                    VESSEL_NUMBER_HEADERS
                ):
                    imo_no = by_hand.parse_vessel_number(
                        by_hand.cell(header, record, *VESSEL_NUMBER_HEADERS)
                    )
                    expected.append(
                        (
                            file["file_id"],
                            imo_no,
                            *(
                                by_hand.cell(header, record, name)
                                for name in text_columns
                            ),
                        )
                    )
    assert_same_rows(dataset.query("fleet_csv_load"), expected)


def test_area_csv_load(dataset):
    columns = [field.headers[0] for field in COUNTRY_AREAS.fields]
    mappings = []
    for file in get_feed_files(dataset, "areas"):
        header, records = by_hand.csv_records(file["file_bytes"], "iso-8859-1")
        valid_records = [
            record
            for record in records
            if len(record) <= len(header) and set(columns) <= set(header)
        ]
        mappings += [
            {**file, **{name: by_hand.cell(header, record, name) for name in columns}}
            for record in valid_records
        ]
    expected = [
        (
            *mapping,
            len(rows),
            len({row["file_id"] for row in rows}),
            max(row["landed_at"] for row in rows),
        )
        for mapping, rows in by_hand.group_rows(mappings, *columns).items()
    ]
    assert_same_rows(dataset.query("area_csv_load"), expected)


def compute_expected_file_status(feed, content):
    feed_specs = {
        "sheet": (
            by_hand.sheet_records,
            "Fleet detail",
            [{"technical.manager"}, {"classgroup"}],
        ),
        "register": (by_hand.sheet_records, None, [{"imo no"}]),
        "fleet": (by_hand.csv_records, "utf-8-sig", [{"lr no", "lrno", "imo no"}]),
        "areas": (by_hand.csv_records, "iso-8859-1", [{"area"}]),
    }
    try:
        reader, reader_arg, required_columns = feed_specs[feed]
        header, rows = reader(content, reader_arg)
    except (KeyError, BadZipFile, UnicodeDecodeError):
        return "unreadable", None
    except IndexError:
        return "tab_missing", None
    has_required_columns = all(
        aliases & {name.strip().lower() for name in header}
        for aliases in required_columns
    )
    return (
        "empty" if not rows else "ok" if has_required_columns else "columns_missing"
    ), len(rows)


def test_landed_file_audit(dataset):
    expected = []
    for (content,), identical_files in by_hand.group_rows(
        dataset.rows("landed_files"), "file_bytes"
    ).items():
        first_file_id = min(file["file_id"] for file in identical_files)
        for file in identical_files:
            copy_of = None if file["file_id"] == first_file_id else first_file_id
            expected.append(
                (
                    file["file_id"],
                    file["feed"],
                    len(content),
                    *compute_expected_file_status(file["feed"], content),
                    copy_of,
                )
            )
    assert_same_rows(dataset.query("landed_file_audit"), expected)
