"""Extract cell text from .xlsx files on the executors. Header mapping, null handling and casting are left to Spark."""

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

UNREADABLE = "unreadable"
TAB_MISSING = "tab_missing"
ROWS_PER_PART = 2_000

_ROWS_TYPE = pa.list_(pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())}))
_METADATA_SCHEMA = pa.schema(
    dict(
        part=pa.int32(),
        problem=pa.string(),
        header=pa.list_(pa.string()),
        data_rows=pa.int64(),
        from_1904=pa.bool_(),
    )
)
PART_SCHEMA = _METADATA_SCHEMA.append(pa.field("rows", _ROWS_TYPE))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per sheet part for ``mapInArrow``, replacing ``file_bytes`` and ``tab`` with :data:`PART_SCHEMA`."""
    for batch in batches:
        passthrough = batch.drop_columns(["file_bytes", "tab"])
        for index, (workbook, sheet_name) in enumerate(
            zip(batch["file_bytes"], batch["tab"])
        ):
            metadata, parts = _read(workbook.as_py(), sheet_name.as_py())
            for part_no, rows in enumerate(parts or [pa.array([[]], _ROWS_TYPE)]):
                metadata_batch = pa.RecordBatch.from_pylist(
                    [{"part": part_no, **metadata}], _METADATA_SCHEMA
                )
                columns = [
                    *passthrough.slice(index, 1).columns,
                    *metadata_batch.columns,
                    rows,
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*passthrough.schema.names, *PART_SCHEMA.names]
                )


def _read(workbook: bytes, sheet_name: str | None) -> tuple[dict, list[pa.Array]]:
    """Return the sheet's metadata and its rows in parts. Rows are returned only if the entire sheet parses."""
    try:
        with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
            sheet_path, strings_path = _find_sheet_members(archive, sheet_name)
            if sheet_path is None:
                return {"problem": TAB_MISSING}, []
            shared_strings = (
                [
                    _text(element)
                    for element in _iter_elements(archive, strings_path, "si")
                ]
                if strings_path
                else []
            )
            metadata, parts = _to_arrow_batches(
                _rows(archive, sheet_path, shared_strings)
            )
            date1904_flags = {
                element.get("date1904")
                for element in _iter_elements(archive, "xl/workbook.xml", "workbookPr")
            }
            return {
                **metadata,
                "from_1904": bool(date1904_flags & {"1", "true"}),
            }, parts
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many exception types, from the ZIP reader, the decompressor or the XML parser.
        return {"problem": UNREADABLE}, []


def _to_arrow_batches(
    rows: Iterator[tuple[int, dict[int, str]]],
) -> tuple[dict, list[pa.Array]]:
    """Use row 1 as the header and convert the remaining rows to Arrow in chunks to limit memory use."""
    first_row = list(islice(rows, 1))
    header_cells = dict(first_row).get(1, {})
    col_indices = range(max(header_cells, default=-1) + 1)
    records = (
        (row_no, [cells.get(index) for index in col_indices])
        for row_no, cells in chain(first_row, rows)
        if row_no > 1
    )
    parts = []
    while part := list(islice(records, ROWS_PER_PART)):
        parts.append(pa.array([part], _ROWS_TYPE))
    header = [header_cells.get(index) for index in col_indices]
    return {
        "header": header,
        "data_rows": sum(len(part.values) for part in parts),
    }, parts


def _find_sheet_members(
    archive: zipfile.ZipFile, sheet_name: str | None
) -> tuple[str | None, str | None]:
    """Return the archive paths of the named sheet (the first if no name is given) and the shared strings table."""
    paths_by_id, strings_path = {}, None
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        paths_by_id[relationship.get("Id")] = path
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_path = path
    if strings_path is None and "xl/sharedStrings.xml" in archive.namelist():
        strings_path = "xl/sharedStrings.xml"
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        if sheet_name is None or sheet.get("name") == sheet_name:
            (relationship_id,) = (
                value for name, value in sheet.items() if name.endswith("}id")
            )
            return paths_by_id[relationship_id], strings_path
    return None, None


def _rows(
    archive: zipfile.ZipFile, path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, values by column index) for each non-empty row."""
    row_no = 0
    for row in _iter_elements(archive, path, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, col_index = {}, -1
        for cell in row:
            col_index = _column_index(cell.get("r")) if cell.get("r") else col_index + 1
            if value := _parse_cell_value(cell, shared_strings):
                cells[col_index] = value
        if cells:
            yield row_no, cells


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "e":
        return "#N/A"
    for child in cell:
        if child.tag.endswith("}is"):
            return _text(child)
        if child.tag.endswith("}v") and child.text:
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _text(element: ElementTree.Element) -> str:
    """Concatenate a string element's text and rich-text runs, excluding phonetic hints."""
    text_nodes = (child for child in element if child.tag.endswith(("}t", "}r")))
    return "".join(
        _text(node) if node.tag.endswith("}r") else node.text or ""
        for node in text_nodes
    )


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not (letters.isascii() and letters.isupper() and len(letters) <= 3):
        raise ValueError(f"Not a cell address: {address}")
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no - 1


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag_name
    with archive.open(path) as member:
        for _, element in ElementTree.iterparse(member):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
