"""Compare queries over landed list pages with pure-Python reference implementations on the same JSON."""

import json
from itertools import pairwise
from operator import itemgetter

import pytest

from fleetroll.functions.fields import SYSTEM_FIELDS
from fleetroll.functions.names import make_names_unique
from fleetroll.registry import sql_definitions
from tests.support.by_hand import (
    group_rows,
    is_usable,
    list_items,
    parse_page_object,
    parse_vessel_number,
)
from tests.support.compare import assert_same_rows, assert_same_table, collect_rows


@pytest.fixture
def pages(dataset):
    return dataset.rows("list_pages")


def test_list_pages_scan(dataset, pages):
    actual = [
        (*row[:3], json.loads(row[3] or "{}"))
        for row in collect_rows(dataset.query("list_pages_scan"))
    ]
    get_key = itemgetter("page_id", "place", "item_id")
    assert_same_rows(
        actual, [(*get_key(item), dict(item["raw"])) for item in list_items(pages)]
    )


def test_decode_field_names(dataset, pages):
    items = list_items(pages)
    expected = [
        (item["page_id"], item["place"], *field)
        for item in items
        for field in item["decoded"].items()
    ]
    assert_same_rows(dataset.query("decode_field_names"), expected)


def test_drop_fields(dataset, pages):
    items = list_items(pages)
    fields = [
        (item["page_id"], item["place"], *field)
        for item in items
        for field in dict(item["raw"]).items()
    ]
    assert_same_rows(
        dataset.query("drop_fields"),
        [field for field in fields if field[2] not in SYSTEM_FIELDS],
    )


def test_field_name_union(dataset, pages):
    expected = {
        (item["list_name"], name)
        for item in list_items(pages)
        for name in item["decoded"]
    }
    assert_same_rows(dataset.query("field_name_union"), expected)


def test_flatten_fields(dataset, pages):
    items = list(list_items(pages))
    names = sorted({name for item in items for name in item["decoded"]})
    table = dataset.query("flatten_fields")
    assert table.column_names == make_names_unique(["list_name", "id", *names])
    assert_same_rows(
        table,
        [
            (item["list_name"], item["item_id"], *map(item["decoded"].get, names))
            for item in items
        ],
    )


def test_list_export(dataset, pages):
    expected = [
        (item["list_name"], item["item_id"], name, value)
        for item in list_items(pages)
        for name, value in {**item["decoded"], "id": item["item_id"]}.items()
        if value and name not in SYSTEM_FIELDS
    ]
    assert_same_rows(dataset.query("list_export"), expected)


def test_lists_to_detail(dataset, pages):
    latest_export_pages = [
        page
        for group in group_rows(pages, "site_id", "list_name").values()
        for page in max(group_rows(group, "export_id").items())[1]
    ]
    lists = {"fleet": [], "models": []}
    for item in list_items(
        page for page in latest_export_pages if page["list_name"] in lists
    ):
        fields = item["decoded"]
        names = "Ship_Name", "Client_Name", "Status", "Contract_Signed_Date"
        row = {name.lower(): fields.get(name) or None for name in names}
        row["lr_no"] = parse_vessel_number(
            fields.get("LR_No" if item["list_name"] == "fleet" else "LRNo")
        )
        lists[item["list_name"]].append(row)
    expected = dataset.sql(
        sql_definitions()["vessel_detail"],
        fleet_list=lists["fleet"],
        model_list=lists["models"],
    )
    assert_same_table(dataset.query("lists_to_detail"), expected)


def test_list_page_audit(dataset, pages):
    expected = []
    for key, group in group_rows(pages, "site_id", "list_name", "export_id").items():
        bodies = [parse_page_object(page) for page in group if is_usable(page)]
        malformed_count = sum(parse_page_object(page) is None for page in group)
        page_counts = (
            len(group),
            len(bodies),
            len(group) - len(bodies) - malformed_count,
            malformed_count,
        )
        item_counts = sum(len(body["value"]) for body in bodies), len(
            {item["item_id"] for item in list_items(group)}
        )
        expected.append(
            (
                *key,
                *page_counts,
                *item_counts,
                any(not body.get("@odata.nextLink") for body in bodies),
            )
        )
    assert_same_rows(dataset.query("list_page_audit"), expected)


def test_list_field_catalog(dataset, pages):
    items = list_items(pages, keep_anonymous=True)
    field_rows = [
        {**item, "name": name, "value": value}
        for item in items
        for name, value in item["decoded"].items()
    ]
    expected = []
    for (list_name, name), rows in group_rows(field_rows, "list_name", "name").items():
        raw_names = {
            raw
            for row in rows
            for raw, _ in row["raw"]
            if "_".join(raw.split("_x0020_")) == name
        }
        fetch_times = [row["fetched_at"] for row in rows]
        nonempty_count = sum(bool(row["value"]) for row in rows)
        expected.append(
            (
                list_name,
                name,
                len(raw_names),
                len(rows),
                nonempty_count,
                min(fetch_times),
                max(fetch_times),
            )
        )
    assert_same_rows(dataset.query("list_field_catalog"), expected)


def test_list_export_changes(dataset, pages):
    def build_snapshot(export_pages):
        sorted_items = sorted(
            list_items(export_pages), key=itemgetter("page_id", "place")
        )
        return {
            item["item_id"]: {pair for pair in dict(item["raw"]).items() if pair[1]}
            for item in sorted_items
        }

    expected = []
    for list_key, valid_pages in group_rows(
        filter(is_usable, pages), "site_id", "list_name"
    ).items():
        exports = [
            (export_id, build_snapshot(group))
            for (export_id,), group in sorted(
                group_rows(valid_pages, "export_id").items()
            )
        ]
        for (previous_id, before), (current_id, after) in pairwise(exports):
            changes = {
                item_id: ("added", None) for item_id in after.keys() - before.keys()
            }
            changes |= {
                item_id: ("removed", None) for item_id in before.keys() - after.keys()
            }
            for item_id in before.keys() & after.keys():
                if changed_fields := {
                    name for name, _ in before[item_id] ^ after[item_id]
                }:
                    changes[item_id] = "edited", ",".join(sorted(changed_fields))
            expected += [
                (*list_key, current_id, item_id, previous_id, *change)
                for item_id, change in changes.items()
            ]
    assert_same_rows(dataset.query("list_export_changes"), expected)


def test_list_item_upsert(dataset, pages):
    expected = []
    for key, versions in group_rows(
        list_items(pages), "site_id", "list_name", "item_id"
    ).items():
        latest = max(versions, key=itemgetter("fetched_at", "page_id", "place"))
        fields = map(
            dict(latest["raw"]).get,
            ["Status", "Client_x0020_Name", "Last_x0020_Updated"],
        )
        first_seen = min(item["fetched_at"] for item in versions)
        expected.append(
            (
                *key,
                latest["page_id"],
                latest["export_id"],
                latest["fetched_at"],
                first_seen,
                *fields,
            )
        )
    assert_same_rows(dataset.query("list_item_upsert"), expected)


def test_stream_list_items(dataset, pages):
    expected = set()
    for item in list_items(pages):
        fields = item["decoded"]
        vessel_number = parse_vessel_number(
            fields.get("LRNo") if fields.get("LR_No") is None else fields["LR_No"]
        )
        text_values = fields.get("Ship_Name") or None, fields.get("Status") or None
        expected.add(
            (
                item["export_id"],
                item["list_name"],
                item["item_id"],
                vessel_number,
                *text_values,
            )
        )
    assert_same_rows(dataset.query("stream_list_items"), expected)


def test_page_chain_walk(dataset, pages):
    expected = []
    for (export_id,), valid_pages in group_rows(
        filter(is_usable, pages), "export_id"
    ).items():
        page_by_url = {
            page["url"]: page for page in sorted(valid_pages, key=itemgetter("page_id"))
        }
        start_urls = [url for url in page_by_url if "skiptoken" not in url]
        url, positions = (
            min(
                start_urls,
                key=lambda start_url: page_by_url[start_url]["page_id"],
                default=None,
            ),
            {},
        )
        while url in page_by_url and url not in positions:
            positions[url] = len(positions) + 1
            url = parse_page_object(page_by_url[url]).get("@odata.nextLink")
        state = (
            "no_start"
            if not start_urls
            else "complete" if not url else "loop" if url in positions else "broken"
        )
        expected += [
            (export_id, page["page_id"], positions.get(page["url"]), state)
            for page in page_by_url.values()
        ]
    assert_same_rows(dataset.query("page_chain_walk"), expected)
