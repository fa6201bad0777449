"""Generate small tables sampled from pools of edge-case values, so nulls, ties and duplicates are common.

All names, URLs and corrupt files here are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from fleetroll.config import DEFAULT_TARIFF
from fleetroll.layouts import COUNTRY_AREAS, FLEET_LIST, MARKET_SHEET, SHIP_REGISTER
from tests.support.workbooks import ERROR_CELL, build_workbook

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "cr\rlf\n",
    "back\\slash",
    "#1",
    " Ä😀 ",
    "Ａ",
]
TEXTS.append("x" * 300)
MANAGERS = [
    None,
    "",
    "...",
    "---",
    "Ab",
    "ab",
    "Abe",
    *["Northwind Marine Ltd"] * 6,
    "NORTHWIND  MARINE LTD.",
    "Northwind Marine",
    "Northwynd Marine Ltd",
    "Nortwynd Marine Ltd",
    "Nortwynd Mariner Ltd",
    "Ørsund 😀 Rederi AS",
    "Ørsund Ａ Rederi AS",
    "Seahawks",
    "Seahawk",
    "Seahawkz",
    *(f"Line {letter * 3}" for letter in "bcdefghijklmnopq"),
]
COUNTRIES = [
    None,
    "",
    "Japan",
    "japan",
    "Côte d'Or",
    "Côte d'Or",
    "Far Isle",
    "FarIsle ",
    "Nowhere",
]
AREAS = [None, "", "North", "North", "north", "NA", "a/b=c%", 'Ö, "x"\n']
TYPE_DETAILS = [
    None,
    "Tug",
    "Tug",
    "tug",
    "Ore hauler",
    "Ore hauler",
    "Day ferry",
    "Sloop",
    "Unknown",
]
SHIP_TYPES = [
    None,
    "",
    "Ferry",
    "Gas",
    "Yacht",
    " Yacht",
    "Bulk carrier",
    "OSV",
    "Barge",
    "general cargo",
]
CLASSES = [None, "", "LR", "LR", "LR", "lr", "NK", "AB", "ZZ"]
STATUSES = [
    None,
    "",
    " ",
    "Active",
    "transfer",
    "contract sent",
    *["Contract sent"] * 6,
]
BUILD_DATES = [
    None,
    0,
    -200101,
    99,
    199912,
    200000,
    200001,
    200001,
    200113,
    200512,
    200601,
    202601,
    2001010,
]
FEE_TEXTS = [
    None,
    "",
    "TBC",
    " 100\t",
    "0",
    "+5.",
    ".005",
    "-0.015",
    "6.4e3",
    "1,000",
    "12d",
    "NaN",
    "１２",
    "0x1p3",
]
EXTREME_FEE_TEXTS = ["1e999", "1e25", "1e-999999999", "99999999.995"]
NUMBER_TEXTS = [
    None,
    "",
    "1",
    "1.0",
    "01",
    " 2",
    "3\n",
    "4",
    "5.0",
    "6",
    "7.00",
    "-8",
    "x",
    "9" * 19,
    "77",
]
LABELS = [None, "", " ", "Gas", "gas", "\N{NO-BREAK SPACE}Gas", "0", "Other", "LR"]
CONFLICTING_LABELS = ["a.b`c", "fleet_total", "Other_ship"]
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 1),
    datetime(2024, 5, 1, 0, 0, 0, 1),
    datetime(2024, 6, 8, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
DELAYS = [
    timedelta(0),
    timedelta(hours=-1),
    timedelta(hours=168),
    timedelta(hours=168, microseconds=1),
    timedelta(60),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    vessel_numbers = list(range(1, 70))
    join_keys = [None, None, 900, *vessel_numbers[:55]]

    def generate_rows(count, add_duplicates=True, **pools):
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows[:10], k=count // 8 if add_duplicates else 0)

    register = generate_rows(
        150,
        imo_no=vessel_numbers,
        ship_name=[None, "AURORA", "aurora ", "AUR  ORA", "AURØRA", "😀"],
        manager_name=MANAGERS,
        manager_country=COUNTRIES,
        type_detail=TYPE_DETAILS,
        class1=CLASSES,
        class2=TEXTS,
        gb_owner=[
            *[None] * 40,
            "",
            "  Not disclosed",
            "Ab",
            " Ab",
            *(f"Owner {n}" for n in range(15)),
        ],
        gbo_country=COUNTRIES,
        lbp=[
            None,
            0.0,
            -0.0,
            -3.0,
            math.nan,
            math.inf,
            1e12,
            50.0,
            50.125,
            120.5,
            121.0,
            300.0,
            80.0,
            64.0,
        ],
        gt=[None, 0, -1, 3_000_000_000, *range(500, 90_000, 7_000)],
        dwt=[None, 0, *range(300, 90_000, 9_000)],
        dob=BUILD_DATES,
        cob=COUNTRIES[:4],
        ship_builder=TEXTS[:5],
        yard_no=[None, "", "H1", "2", "9" * 30],
        glimo=[*[None] * 8, *[1] * 15, *range(2, 50)],
    )
    changes = generate_rows(
        160,
        add_duplicates=False,
        lr_no=[None, 900, 901, *[1] * 8, *vessel_numbers[:25]],
        change_kind=["upsert", "upsert", "upsert", "delete", "DELETE"],
        status=STATUSES,
        client_name=TEXTS,
        changed_at=TIMESTAMPS,
    )
    for change_id, change in enumerate(changes):
        change.update(
            change_id=change_id, received_at=change["changed_at"] + rng.choice(DELAYS)
        )
    sheet_rows = generate_rows(
        240,
        add_duplicates=False,
        uploaded_on=[date(2024, 1, 15), date(2024, 4, 15), date(2023, 12, 31)],
        technical_manager=[
            None,
            "",
            "0",
            "Ab",
            " Ab\x1c",
            "A\N{IDEOGRAPHIC SPACE} b",
            "ab",
            "y" * 256,
            MANAGERS[7],
        ],
        tech_manager_domicile=[None, "Japan", "Japan", "Japan "],
        lr_region=[None, "East", "East", "East", ""],
        ship_type_profile_main=LABELS + CONFLICTING_LABELS,
        classgroup=LABELS,
        approx_enrol_fee=FEE_TEXTS * 4 + EXTREME_FEE_TEXTS,
        imo_no=NUMBER_TEXTS + [str(number) for number in vessel_numbers[8:40]],
        gt=[None, " +12", "-2147483648", "2147483647"],
        lbp=[None, "1.5", "2147483648"],
        remarks=[None] * 30 + TEXTS,
    )
    return {
        "ship_register": register,
        "fleet_list": generate_rows(
            70,
            lr_no=join_keys,
            ship_name=[None, "AURORA", " Aurora", "AURA", "😀😀"],
            client_name=MANAGERS,
            status=STATUSES,
            contract_signed_date=[
                *[
                    None,
                    "",
                    "soon",
                    "2/30/2020",
                    "13/1/2020",
                    "2020-1-5",
                    "1/1/1899",
                    "1/2/2020\n",
                    "2020-03-01T10",
                ],
                *[
                    " 2020-02-29 ",
                    "2021-02-29",
                    "7/19/2020 12:00 AM",
                    "01/02/2022 a\nb",
                    "12/31/2021",
                ],
            ],
            remarks=TEXTS,
            project_type=TEXTS[:4],
            country=COUNTRIES,
            last_updated=[None, *TIMESTAMPS],
            annual_sub_month=[
                None,
                "",
                "May",
                " JUNE ",
                "sep",
                "Sept",
                "1",
                "01",
                "001",
                "12",
                "13",
                "0",
            ],
        ),
        "case_summary": generate_rows(
            90, imo_no=join_keys, note_flag=[None, "Yes", "No"], eco_flag=[None, "Yes"]
        ),
        "model_list": generate_rows(
            30, lr_no=join_keys, model_ref=TEXTS, modified_at=[None, *TIMESTAMPS[:2]]
        ),
        "country_areas": generate_rows(8, manager_country=COUNTRIES[:-2], area=AREAS),
        "ship_types": generate_rows(
            8, type_detail=TYPE_DETAILS[:-1], ship_type=SHIP_TYPES
        ),
        "fee_tariff": [
            {"fee_label": label, "fee": fee}
            for label, fee in {**DEFAULT_TARIFF, "": 7}.items()
        ],
        "fleet_changes": changes + rng.choices(changes, k=30),
        "sheet_rows": [
            {**row, "row_id": row_id}
            for row_id, row in enumerate(sheet_rows + sheet_rows[:20], start=-5)
        ],
        "office_detail": generate_rows(
            150,
            imo_no=join_keys[:30],
            manager_name=MANAGERS + [f"Newcomer {n}" for n in range(20)],
            manager_country=[None, "", "Japan", "Japan", "Japan", "Japan"],
            area=AREAS,
            client_name=MANAGERS,
            ship_name=TEXTS,
            ship_type=SHIP_TYPES,
            class1=CLASSES,
            gt=[None, 500],
            dob=BUILD_DATES,
            cob=COUNTRIES[:4],
            status=STATUSES,
            enrol_fee=[None, 0, -50, 1, 100, 100, 100, 125, 150, 90_000],
        ),
        "list_pages": _generate_list_pages(rng),
        "landed_files": _generate_landed_files(rng),
    }


def _generate_list_pages(rng):
    vessel_numbers = [*NUMBER_TEXTS, *range(1, 40)]
    pools = {
        "LR_x0020_No": vessel_numbers,
        "LRNo": vessel_numbers,
        "Ship_x0020_Name": TEXTS,
        "Ship_Name": TEXTS,
        "Client_x0020_Name": TEXTS,
        "Status": STATUSES,
        "status": ["lower"],
        "id": ["shadow"],
        "ID": [7],
        "Edit": [""],
        "a.b_x002f_`c`": ["odd", 12345678901234567890123],
    }

    def generate_item():
        names = rng.choices(list(pools), k=rng.randrange(12))
        fields = ", ".join(
            f"{json.dumps(name)}: {json.dumps(rng.choice(pools[name]))}"
            for name in names
        )
        item_id = json.dumps(rng.choice([None, "", "1", 1, "2", "3", "03", " 4"]))
        complete_item = f'{{"id": {item_id}, "fields": {{{fields}}}}}'
        return rng.choice(
            [
                *[complete_item] * 12,
                f'{{"id": {item_id}}}',
                f'{{"fields": 5, "id": {item_id}}}',
                "null",
                "7",
            ]
        )

    def build_page_url(page_index):
        return "https://lists.example.invalid/items" + (
            f"?skiptoken={page_index}" if page_index else ""
        )

    pages = []
    for export_id in range(14):
        num_pages = rng.choice([1, 2, 3, 4, 9])
        for page_index in [*range(num_pages), rng.randrange(num_pages)]:
            next_link = (
                build_page_url(page_index + 1)
                if page_index + 1 < num_pages
                else rng.choice([None, "", build_page_url(1), build_page_url(99)])
            )
            items = ", ".join(generate_item() for _ in range(rng.randrange(5)))
            body = f'{{"value": [{items}], "@odata.nextLink": {json.dumps(next_link)}}}'
            malformed_bodies = [
                None,
                "",
                "<html>",
                body[:-1],
                f"{body} x",
                f"[{body}]",
                f"{body},{body}",
            ]
            malformed_bodies += ["null", "{'value': []}"]
            error_bodies = [
                '{"error": {"code": "busy"}}',
                '{"value": {"id": 1}}',
                '{"value": null}',
                "{}",
            ]
            page = {
                "site_id": export_id % 2,
                "list_name": ["fleet", "fleet", "models", "models", "fleet", "../ö x*"][
                    export_id % 6
                ],
                "export_id": export_id,
                "url": build_page_url(page_index),
                "fetched_at": rng.choice(TIMESTAMPS),
                "body": (
                    body
                    if rng.random() < 0.8
                    else rng.choice(malformed_bodies + error_bodies)
                ),
            }
            pages.append(page)
    rng.shuffle(pages)
    return [{**page, "page_id": page_id} for page_id, page in enumerate(pages)]


def _generate_landed_files(rng):
    def generate_grid(layout, cell_values):
        header = [
            rng.choice(field.headers) for field in layout.fields if rng.random() < 0.85
        ]
        header += rng.choice(
            [[], ["Extra", *header[:1]], [None] * 9 + ["Far"], ["IMO No"]]
        )
        rng.shuffle(header)
        if rng.random() < 0.2:
            header = [name and name.upper() + " " for name in header]
        widths = rng.choices(
            [0, 1, *[len(header)] * 6, len(header) + 1], k=rng.choice([0, 3, 8, 8])
        )
        rows = [rng.choices(cell_values, k=width) for width in widths]
        return [header, *rows, *rows[:1], [None, None]]

    def to_csv_bytes(rows, encoding):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(rows)
        return buffer.getvalue().encode(encoding, errors="replace")

    files = [
        ("unknown", b"a,b\n1,2\n"),
        ("fleet", b"LR No\n\xff\n"),
        ("fleet", b"\n\nLR No\r\n \n\n5"),
        ("areas", b"Area"),
    ]
    cell_values = [*TEXTS, *NUMBER_TEXTS, 3, 12, 950, 2.5, "1e3", ERROR_CELL]
    for _ in range(8):
        tab = rng.choice([MARKET_SHEET.tab] * 5 + ["fleet detail"])
        files.append(
            (
                "sheet",
                build_workbook(
                    {
                        "Notes": [["x"], ["y"]],
                        tab: generate_grid(MARKET_SHEET, cell_values),
                    }
                ),
            )
        )
        files.append(
            (
                "register",
                build_workbook(
                    {
                        "Ships": generate_grid(SHIP_REGISTER, cell_values),
                        "Notes": [["IMO No"], [1]],
                    }
                ),
            )
        )
        files.append(
            (
                "fleet",
                to_csv_bytes(
                    generate_grid(FLEET_LIST, TEXTS + NUMBER_TEXTS),
                    rng.choice(["utf-8", "utf-8-sig"]),
                ),
            )
        )
        files.append(
            (
                "areas",
                to_csv_bytes(
                    generate_grid(COUNTRY_AREAS, COUNTRIES + AREAS), "iso-8859-1"
                ),
            )
        )
    files += files[4:8] + [(feed, content[:150]) for feed, content in files[4:6]]
    files += [(feed, b"") for feed in ("sheet", "register", "fleet", "areas")]
    return [
        dict(
            file_id=file_id,
            feed=feed,
            file_name="x",
            landed_at=rng.choice(TIMESTAMPS[:3]),
            file_bytes=content,
        )
        for file_id, (feed, content) in enumerate(files)
    ]
