"""Tests for the open fee bridge, checked against a per-vessel comparison of two detail snapshots."""

from collections import Counter, defaultdict
from datetime import datetime

from fleetroll.config import MANAGER_KEY
from fleetroll.operators.voting import commonest_values
from fleetroll.plans import single_detail
from fleetroll.registry import sql_definitions
from fleetroll.reports.movements import open_fee_bridge
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset, write_tables

STEPS = [
    "opening",
    "new",
    "moved_in",
    "repriced",
    "won",
    "lost",
    "moved_out",
    "closing",
]


def compute_expected(before, after):
    def get_open_offer_key(row):
        return (
            tuple(map(row.get, MANAGER_KEY))
            if row and row["status"] == "Contract sent"
            else None
        )

    before, after = (
        {row["imo_no"]: row for row in detail} for detail in (before, after)
    )
    fees_by_manager = defaultdict(Counter)
    for imo_no in before.keys() | after.keys():
        old_row = before.get(imo_no)
        new_row = after.get(imo_no)
        old_key = get_open_offer_key(old_row)
        new_key = get_open_offer_key(new_row)
        if old_key:
            fees_by_manager[old_key]["opening"] += old_row["enrol_fee"]
        if new_key:
            fees_by_manager[new_key]["closing"] += new_row["enrol_fee"]
        if old_key and old_key == new_key:
            fees_by_manager[old_key]["repriced"] += (
                new_row["enrol_fee"] - old_row["enrol_fee"]
            )
        if old_key and old_key != new_key:
            fees_by_manager[old_key][
                "moved_out" if new_key else "won" if new_row else "lost"
            ] += old_row["enrol_fee"]
        if new_key and old_key != new_key:
            fees_by_manager[new_key]["moved_in" if old_key else "new"] += new_row[
                "enrol_fee"
            ]
    return [
        (*key, *(fees[step] for step in STEPS)) for key, fees in fees_by_manager.items()
    ]


def test_open_fee_bridge(dataset):
    sql = sql_definitions()
    updated = {
        "fleet_list": dataset.sql(sql["fleet_list_merge"]).to_pylist(),
        "ship_register": dataset.query("register_refresh").to_pylist(),
    }
    before, after = (
        dataset.sql(sql["detail_one_row_per_vessel"], **tables).to_pylist()
        for tables in ({}, updated)
    )
    assert_same_rows(dataset.query("open_fee_bridge"), compute_expected(before, after))


def test_computes_modes_only_for_offered_vessels_and_once_per_lookup(
    spark, tmp_path, monkeypatch
):
    # Synthetic vessels: 1 stays open, 2 is won, 3 gets an offer, 4 is deleted, and 5 had its offer superseded.
    offer = "Contract sent"
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    fleet_rows = [
        (1, offer, None),
        (1, offer, None),
        (2, offer, early),
        (3, None, None),
        (4, offer, early),
    ]
    fleet_rows += [
        (5, offer, early),
        (5, "Active", late),
        (6, "Active", early),
        (None, offer, early),
    ]
    changes = [(2, "update", "Active"), (3, "update", offer), (4, "delete", None)]
    imo_numbers = [*range(100), 1, None]
    tables = {
        "fleet_list": [
            {"lr_no": n, "status": status, "last_updated": ts}
            for n, status, ts in fleet_rows
        ],
        "fleet_changes": [
            {
                "change_id": n,
                "lr_no": n,
                "change_kind": kind,
                "status": status,
                "changed_at": late,
            }
            for n, kind, status in changes
        ],
        "ship_register": [
            {"imo_no": n, "manager_name": "A", "glimo": 7, "dob": n}
            for n in imo_numbers
        ],
        "case_summary": [{"imo_no": n} for n in imo_numbers],
        "country_areas": [{"area": "Z"}],
        "ship_types": [{"ship_type": "Ferry"}],
        "fee_tariff": [
            {"fee_label": "Ferry", "fee": 10},
            {"fee_label": "enrolled_sister", "fee": 1},
        ],
    }
    calls = []

    def commonest_values_spy(df, key):
        calls.append((key, df.count()))
        return commonest_values(df, key)

    monkeypatch.setattr(single_detail, "commonest_values", commonest_values_spy)
    bridge = Dataset(spark, write_tables(tmp_path, tables)).query("open_fee_bridge")
    assert_same_rows(bridge, [("A", None, "Z", 30, 10, 0, 0, 10, 10, 0, 20)])
    assert Counter(calls) == {
        ("imo_no", 6): 3,
        ("manager_country", 1): 1,
        ("type_detail", 1): 1,
    }


def test_computes_every_bridge_step(spark):
    def create_detail_df(*vessels):
        rows = [
            (n, manager, None, "Z", status or "Contract sent", fee)
            for n, manager, status, fee in vessels
        ]
        key_schema = ", ".join(f"{key} string" for key in MANAGER_KEY)
        return spark.createDataFrame(
            rows, f"imo_no long, {key_schema}, status string, enrol_fee long"
        )

    before = create_detail_df(
        (1, "A", "", 1),
        (2, "A", "", 2),
        (3, "A", "", 4),
        (4, "A", "", 8),
        (5, "A", "Active", 16),
    )
    after = create_detail_df(
        (1, "A", "", 101),
        (2, "A", "Active", 2),
        (3, None, "", 40),
        (5, "A", "", 16),
        (6, "A", "", 32),
    )
    expected = [
        ("A", None, "Z", 15, 48, 0, 100, 2, 8, 4, 149),
        (None, None, "Z", 0, 0, 40, 0, 0, 0, 0, 40),
    ]
    assert_same_rows(open_fee_bridge(before, after), expected)
