"""Helpers for building small .xlsx files."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ERROR_CELL = object()


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook with the sheets in the given order and their ZIP entries numbered in reverse.

    Each cell is None, a number, ``ERROR_CELL`` or a string. Strings cycle through shared, inline and rich text.
    """
    shared_strings = []

    def build_cell_xml(row_no, col_idx, value):
        address = f"{chr(ord('A') + col_idx // 26 - 1) if col_idx >= 26 else ''}{chr(ord('A') + col_idx % 26)}{row_no}"
        if value is ERROR_CELL:
            return f'<c r="{address}" t="e"><v>#DIV/0!</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        string_format = (row_no + col_idx) % 3
        if string_format == 0:
            return f'<c r="{address}" t="inlineStr"><is>{_text(value)}</is></c>'
        rich_text = f"<r><rPr><b/></rPr>{_text(value[:2])}</r><r>{_text(value[2:])}</r><rPh>{_text('hint')}</rPh>"
        shared_strings.append(
            f"<si>{_text(value) if string_format == 1 else rich_text}</si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_no, row):
        cells = (
            build_cell_xml(row_no, col_idx, value)
            for col_idx, value in enumerate(row)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    zip_entries, sheets_xml, rels_xml = {}, "", ""
    for sheet_idx, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - sheet_idx}.xml"
        rows_xml = "".join(
            build_row_xml(row_no, row)
            for row_no, row in enumerate(rows, start=1)
            if row
        )
        zip_entries[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_idx + 1}" r:id="rId{sheet_idx}"/>'
        rels_xml += f'<Relationship Id="rId{sheet_idx}" Type="{OFFICE_RELS_NS}/worksheet" Target="{"/xl/" * (sheet_idx % 2)}{path}"/>'
    rels_xml += f'<Relationship Id="strings" Type="{OFFICE_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    zip_entries["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    zip_entries["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    zip_entries["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in zip_entries.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def _text(value):
    return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
