"""Test that the list-to-detail job filters out unlisted vessels before shuffling, without losing output rows."""

import json
from datetime import datetime

import pytest

from fleetroll.config import CLASSIC, CORRECTED
from fleetroll.domain.enrolment import rename_to_imo_no
from fleetroll.operators.sieve import BloomFilter
from fleetroll.plans import routes
from fleetroll.plans.vessel_detail import DetailSources, vessel_detail
from fleetroll.sources.catalog import table_paths
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.shuffles import get_shuffle_records

REGISTERED_COUNT = 3_000
# Vessel 1 is listed twice, one row has no number, and vessel 9999 is not registered.
LISTED_VESSEL_NUMBERS = [1, 1, 2, 5, None, 9999]


def create_synthetic_sources(folder, listed_numbers):
    """Write synthetic source tables and return their paths. Every listed ship has an unlisted sister ship."""
    ships = [
        {"imo_no": number, "glimo": number // 3, "dob": 200001 + number % 3}
        for number in range(REGISTERED_COUNT)
    ]
    ships += [ships[2], {"imo_no": None, "glimo": 1}]
    items = [
        {"id": str(index), "fields": {"LR_No": number}}
        for index, number in enumerate(listed_numbers)
    ]
    page = {
        "page_id": 1,
        "site_id": 1,
        "list_name": "fleet",
        "export_id": 1,
        "fetched_at": datetime(2024, 1, 1),
    }
    tables = {
        "list_pages": [{**page, "url": "page-1", "body": json.dumps({"value": items})}],
        "fleet_list": [{"lr_no": number} for number in listed_numbers],
        "ship_register": ships,
        "case_summary": [{"imo_no": ship["imo_no"]} for ship in ships],
        "country_areas": [{"area": "North"}],
        "ship_types": [{"ship_type": "Ferry"}],
        "fee_tariff": [
            {"fee_label": "Lead", "fee": 5},
            {"fee_label": "Sister", "fee": 1},
        ],
    }
    return table_paths(write_tables(folder, tables))


def test_unlisted_vessels_are_not_shuffled(
    spark, tmp_path, monkeypatch, shuffled_joins
):
    captured_dfs = []

    def capture_vessel_detail(*args, **kwargs):
        captured_dfs.append(vessel_detail(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(routes, "vessel_detail", capture_vessel_detail)
    paths = create_synthetic_sources(tmp_path / "in", LISTED_VESSEL_NUMBERS)
    detail_df = routes.lists_to_detail(spark, paths, str(tmp_path / "out"), "first")
    assert get_shuffle_records(*captured_dfs) < REGISTERED_COUNT / 10
    assert {row.imo_no for row in detail_df.collect()} == {1, 2, 5, None}
    assert_same_rows(detail_df, vessel_detail(DetailSources.read(spark, paths)))


def test_empty_list_produces_empty_detail(spark, tmp_path):
    assert routes.lists_to_detail(
        spark,
        create_synthetic_sources(tmp_path / "in", []),
        str(tmp_path / "out"),
        "first",
    ).isEmpty()


@pytest.mark.parametrize("profile", [CLASSIC, CORRECTED])
def test_undersized_bloom_filter_does_not_change_detail(spark, tmp_path, profile):
    sources = DetailSources.read(
        spark, create_synthetic_sources(tmp_path, LISTED_VESSEL_NUMBERS)
    )
    bloom_filter = BloomFilter.of(
        rename_to_imo_no(sources.fleet_list), "imo_no", words=1
    ).stored()
    assert_same_rows(
        vessel_detail(sources, profile, vessels=bloom_filter),
        vessel_detail(sources, profile),
    )
