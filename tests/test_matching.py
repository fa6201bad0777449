"""Compare the matching jobs with brute-force, all-pairs reference implementations."""

import math
from collections import Counter

import pytest

from fleetroll.matching.companies import resolve_companies
from fleetroll.registry import sql_definitions
from tests.support.by_hand import (
    find_connected_components,
    edit_distance,
    normalize_name,
    group_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import frame


@pytest.fixture
def fleets(dataset):
    ships_by_manager = group_rows(dataset.rows("ship_register"), "manager_name")
    return {
        name: ships for (name,), ships in ships_by_manager.items() if name is not None
    }


def test_manager_owner_groups(dataset, fleets):
    owners = {
        name: {(ship["gb_owner"] or "").strip(" ") for ship in ships}
        - {"", "Not disclosed"}
        for name, ships in fleets.items()
    }
    expected = []
    for members in find_connected_components(
        fleets, lambda left, right: owners[left] & owners[right]
    ):
        vessels = {ship["imo_no"] for name in members for ship in fleets[name]}
        expected += [
            (name, min(members), len(members), len(vessels)) for name in members
        ]
    assert_same_rows(dataset.query("manager_owner_groups"), expected)


def test_referral_distance(dataset, fleets):
    enrolled = {
        row["lr_no"]
        for row in dataset.rows("fleet_list")
        if row["status"] != "Contract sent"
    }
    sister_groups = {
        name: {ship["glimo"] for ship in ships} - {None}
        for name, ships in fleets.items()
    }
    frontier = {
        name: name
        for name, ships in fleets.items()
        if any(ship["imo_no"] in enrolled for ship in ships)
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {name: (hops, client) for name, client in frontier.items()}
        candidates = {
            name: [
                client
                for neighbour, client in frontier.items()
                if sister_groups[name] & sister_groups[neighbour]
            ]
            for name in fleets.keys() - visited.keys()
        }
        frontier, hops = {
            name: min(clients) for name, clients in candidates.items() if clients
        }, hops + 1
    assert_same_rows(
        dataset.query("referral_distance"),
        [(name, *visited.get(name, (None, None))) for name in fleets],
    )


def test_manager_name_clusters(dataset, fleets):
    normalized = {name: normalize_name(name) for name in fleets}

    def is_linked(left_name, right_name):
        a = normalized[left_name]
        b = normalized[right_name]
        may_be_typo = (
            min(len(a), len(b)) >= 8
            and abs(len(a) - len(b)) <= 1
            and len(set(a) ^ set(b)) <= 2
        )
        return a == b != "" or (
            may_be_typo
            and (a[:4] == b[:4] or a[-4:] == b[-4:])
            and edit_distance(a, b) == 1
        )

    expected = []
    for members in find_connected_components(fleets, is_linked):
        row_counts = {name: len(fleets[name]) for name in members}
        canonical = min(members, key=lambda name: (-row_counts[name], name))
        expected += [
            (name, row_counts[name], canonical, len(members), sum(row_counts.values()))
            for name in members
        ]
    assert_same_rows(dataset.query("manager_name_clusters"), expected)


def test_client_manager_match(dataset, fleets):
    def build_trigrams(names):
        normalized = {
            name: normalize_name(name)
            for name in names
            if len(normalize_name(name or "")) > 2
        }
        return {
            name: {text[i : i + 3] for i in range(len(text) - 2)}
            for name, text in normalized.items()
        }

    clients = build_trigrams(row["client_name"] for row in dataset.rows("fleet_list"))
    managers = build_trigrams(fleets)
    expected = {
        (client, manager): len(a & b) / len(a | b)
        for client, a in clients.items()
        for manager, b in managers.items()
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    }
    rows = collect_rows(dataset.query("client_manager_match"))
    actual = {(client, manager): similarity for client, manager, similarity in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected)
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_comparable_vessels(dataset):
    modelled = {row["lr_no"] for row in dataset.rows("model_list")}
    vessels = {}
    for row in dataset.rows("ship_register"):
        ship = row["type_detail"], row["lbp"], row["gt"], row["dwt"]
        if None not in ship and all(0 < size < math.inf for size in ship[1:]):
            vessels[row["imo_no"]] = min(ship, vessels.get(row["imo_no"], ship))
    features = {
        imo_no: list(map(math.log, ship[1:])) for imo_no, ship in vessels.items()
    }
    models = [
        {"type": vessels[imo_no][0], "number": imo_no}
        for imo_no in modelled & vessels.keys()
    ]
    models_by_type = group_rows(models, "type")

    actual = group_rows(dataset.query("comparable_vessels").to_pylist(), "imo_no")
    for imo_no in vessels.keys() - modelled:
        candidates = [
            model["number"] for model in models_by_type.get(vessels[imo_no][:1], [])
        ]
        distances = {
            candidate: math.dist(features[imo_no], features[candidate])
            for candidate in candidates
        }
        rows = sorted(
            actual.pop((imo_no,), []),
            key=lambda row: (row["distance"], row["comparable_imo_no"]),
        )
        assert [row["neighbour_rank"] for row in rows] == [1, 2, 3][: len(candidates)]
        assert len({row["comparable_imo_no"] for row in rows}) == len(rows)
        for row, expected_distance in zip(rows, sorted(distances.values())):
            assert row["distance"] == pytest.approx(distances[row["comparable_imo_no"]])
            assert row["distance"] == pytest.approx(expected_distance)
    assert not actual


def test_ship_name_mismatches(dataset):
    def normalize(name):
        return " ".join(filter(None, name.lower().split(" ")))

    register = group_rows(dataset.rows("ship_register"), "imo_no")
    expected = []
    for imo_no, listed_name in group_rows(
        dataset.rows("fleet_list"), "lr_no", "ship_name"
    ):
        names = {row["ship_name"] for row in register.get((imo_no,), [])} - {None}
        if names and listed_name is not None and listed_name not in names:
            distance, closest = min(
                (edit_distance(normalize(listed_name), normalize(name)), name)
                for name in names
            )
            expected.append((imo_no, listed_name, closest, distance))
    assert_same_rows(dataset.query("ship_name_mismatches"), expected)


def test_company_identity_resolution(dataset, fleets):
    rows = dataset.query("company_identity_resolution").to_pylist()
    assert (
        max(Counter((row["source"], row["name"]) for row in rows).values(), default=1)
        == 1
    )
    managers = {
        row["name"]: row["mentions"]
        for row in rows
        if row["source"] == "register_manager"
    }
    assert managers == {
        name: len(ships) for name, ships in fleets.items() if normalize_name(name)
    }
    assert len(
        {(normalize_name(row["name"]), row["company_id"]) for row in rows}
    ) == len({normalize_name(row["name"]) for row in rows})
    for members in group_rows(rows, "company_id").values():
        names = {row["name"] for row in members}
        assert {
            (row["company_name"] in names, row["company_spellings"]) for row in members
        } == {(True, len(names))}


def test_companies_merge_on_spelling_country_and_ships(spark):
    managers = [
        *[("Harbour Light Shipping Co., Ltd.", "Norland", 1)] * 5,
        ("HARBOUR LIGHT SHIPPING CO LTD", "Elsewhere", 2),
        ("Harbor Light Shipping Co., Ltd.", "Norland", 3),
        ("Harbour Night Shipping Co., Ltd.", "Southia", 4),
        ("Harbour Light Shipping GmbH", "Southia", 5),
    ]
    clients = [
        ("Harbour Light Shipping", None, 9),
        ("Harbour Lighd Shipping", "Southia", 1),
    ]
    resolved_df = resolve_companies(
        frame(
            spark,
            "ship_register",
            managers,
            ["manager_name", "manager_country", "imo_no"],
        ),
        frame(spark, "fleet_list", clients, ["client_name", "country", "lr_no"]),
        frame(spark, "sheet_rows", []),
        frame(spark, "office_detail", []),
    )
    unmerged = {
        name
        for name, company in resolved_df.select("name", "company_name").collect()
        if company != managers[0][0]
    }
    assert unmerged == {
        "Harbour Night Shipping Co., Ltd.",
        "Harbour Light Shipping GmbH",
    }


def test_name_variants_merge_despite_more_frequent_unrelated_company(spark):
    managers = [
        ("Harbour Night Shipping", "Northia", 1),
        ("Harbour Might Shipping", "Northia", 1),
    ]
    managers += [("Harbour Light Shipping", "Southia", imo_no) for imo_no in (2, 3, 4)]
    register_df = frame(
        spark, "ship_register", managers, ["manager_name", "manager_country", "imo_no"]
    )
    empty_dfs = (
        frame(spark, name, []) for name in ("fleet_list", "sheet_rows", "office_detail")
    )
    resolved_df = resolve_companies(register_df, *empty_dfs)
    ids = dict(resolved_df.select("name", "company_id").collect())
    assert (
        ids["Harbour Night Shipping"]
        == ids["Harbour Might Shipping"]
        != ids["Harbour Light Shipping"]
    )


def test_summary_by_company(dataset):
    rows = [
        row for row in dataset.rows("office_detail") if row["manager_name"] is not None
    ]
    ships_by_manager = {
        name: ships for (name,), ships in group_rows(rows, "manager_name").items()
    }
    normalized = {name: normalize_name(name) for name in ships_by_manager}
    evidence = {}
    for row in rows:
        evidence.setdefault(normalized[row["manager_name"]], set()).update(
            {row["imo_no"], row["manager_country"]} - {None}
        )

    def is_linked(left_name, right_name):
        a = normalized[left_name]
        b = normalized[right_name]
        if min(len(a), len(b)) < 8 or a == b:
            return a == b != ""
        return (
            len(set(a) ^ set(b)) <= 2
            and evidence[a] & evidence[b]
            and edit_distance(a, b) == 1
        )

    company_by_name, spelling_counts = {}, {}
    for members in find_connected_components(ships_by_manager, is_linked):
        company = min(members, key=lambda name: (-len(ships_by_manager[name]), name))
        company_by_name |= dict.fromkeys(members, company)
        spelling_counts[company] = len(members)
    resolved_rows = [
        row | {"manager_name": company_by_name[row["manager_name"]]} for row in rows
    ]
    summary_rows = collect_rows(
        dataset.sql(
            sql_definitions()["manager_summary_corrected"], office_detail=resolved_rows
        )
    )
    expected = [(*row[:3], spelling_counts[row[0]], *row[3:]) for row in summary_rows]
    assert_same_rows(dataset.query("summary_by_company"), expected)
