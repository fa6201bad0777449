"""Simple, unoptimized Python reference parsers for the source formats, used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
import zipfile
from xml.etree import ElementTree

from fleetroll.functions.text import NULL_TOKENS
from tests.support.workbooks import SPREADSHEET_NS, OFFICE_RELS_NS

csv.field_size_limit(2**30)
_XML_NAMESPACES = {"": SPREADSHEET_NS}


def parse_vessel_number(text, sign_pattern=""):
    match = re.fullmatch(rf"({sign_pattern}[0-9]{{1,18}})(\.0)?", text or "")
    return int(match[1]) if match else None


def number(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text or ""
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def normalize_name(name):
    return "".join(char for char in name.lower() if char.isalpha() or char.isdecimal())


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def cell(header, record, *names):
    """Return the value in the leftmost column matching one of ``names``, or None if it is missing or a null token."""
    column_index = next(
        (index for index, name in enumerate(header) if name in names), len(record)
    )
    return (
        record[column_index]
        if column_index < len(record) and record[column_index] not in NULL_TOKENS
        else None
    )


def csv_records(content, encoding):
    """Parse CSV bytes into a header and data records. Raises UnicodeDecodeError if decoding fails."""
    records = [
        record
        for record in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def sheet_records(content, tab=None):
    """Parse an XLSX worksheet into a header and data rows keyed by row number.

    Raises BadZipFile for an invalid archive, or LookupError if the worksheet is missing.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_xml(path):
        return ElementTree.fromstring(archive.read(path))

    def extract_text(item):
        return "".join(
            node.text or ""
            for node in item.findall("t", _XML_NAMESPACES)
            + item.findall("r/t", _XML_NAMESPACES)
        )

    shared_strings = (
        list(map(extract_text, read_xml("xl/sharedStrings.xml")))
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    sheets = read_xml("xl/workbook.xml").findall("sheets/sheet", _XML_NAMESPACES)
    relationship_id = [
        sheet.get(f"{{{OFFICE_RELS_NS}}}id")
        for sheet in sheets
        if tab in (None, sheet.get("name"))
    ][0]
    path = {
        entry.get("Id"): entry.get("Target")
        for entry in read_xml("xl/_rels/workbook.xml.rels")
    }[relationship_id]

    rows = {}
    for element in read_xml("xl/" + path.removeprefix("/xl/")).iterfind(
        "sheetData/row/c", _XML_NAMESPACES
    ):
        column_letters, row_no = re.fullmatch(
            r"([A-Z]+)([0-9]+)", element.get("r")
        ).groups()
        value = element.findtext("v", namespaces=_XML_NAMESPACES)
        if element.get("t") == "s":
            value = shared_strings[int(value)]
        elif element.get("t") == "inlineStr":
            value = extract_text(element[0])
        elif element.get("t") == "e":
            value = "#N/A"
        if value:
            column_index = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(column_letters))
                )
                - 1
            )
            rows.setdefault(int(row_no), [None] * 64)[column_index] = value
    return [column_name or "" for column_name in rows.pop(1, [])], rows


def parse_page_object(page):
    """Parse the page body into a dict, or return None if it is not a JSON object.

    Nested objects are tuples of (name, value) pairs. Integers are kept as their original strings.
    """
    try:
        body = json.loads(page["body"] or "", object_pairs_hook=tuple, parse_int=str)
    except json.JSONDecodeError:
        return None
    return dict(body) if isinstance(body, tuple) else None


def is_usable(page):
    return isinstance((parse_page_object(page) or {}).get("value"), list)


def list_items(pages, keep_anonymous=False):
    """Yield each item with its page's columns, index (``place``), ``item_id``, ``raw`` pairs and ``decoded`` fields."""
    for page in filter(is_usable, pages):
        for item_index, element in enumerate(parse_page_object(page)["value"]):
            item = dict(element) if isinstance(element, tuple) else {}
            raw = item["fields"] if isinstance(item.get("fields"), tuple) else ()
            decoded = {"_".join(name.split("_x0020_")): value for name, value in raw}
            if keep_anonymous or item.get("id") is not None:
                yield {
                    **page,
                    "place": item_index,
                    "item_id": item.get("id"),
                    "raw": raw,
                    "decoded": decoded,
                }


def group_rows(rows, *keys):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def find_connected_components(nodes, has_edge):
    """Yield each connected component as a list of nodes, using brute-force pairwise comparison."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {node for node in unvisited if has_edge(member, node)}
            unvisited -= neighbours
            component.extend(neighbours)
        yield component
