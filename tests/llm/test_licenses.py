"""Tests for detecting injected license notices and for the configured banding miss rate."""

import random

import pytest

from fleetroll.llm.license_notices import NOTICES
from fleetroll.llm.licenses import BandingConfig, scan_licenses
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_detects_every_notice_at_every_offset(spark):
    cases = [
        (name, notice, offset)
        for name in NOTICES
        for notice in NOTICES[name]
        for offset in range(10)
    ]
    rows = [
        (n, f"{generate_text(n, offset)}\n{notice.upper()} {generate_text(-n, n % 20)}")
        for n, (_, notice, offset) in enumerate(cases)
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license", "containment", "license_matches.license"
    )
    assert_same_rows(
        result_df.collect(),
        [(n, name, 1.0, [name]) for n, (name, _, _) in enumerate(cases)],
    )


def test_edited_notices_match_by_exact_containment(spark):
    rng = random.Random(2)
    notice = [f"w{n}" for n in range(52)]
    rows, expected = [], []
    for n in range(300):
        edited_positions = set(rng.sample(range(52), n % 7))
        containment = (
            sum(
                edited_positions.isdisjoint(range(start, start + 3))
                for start in range(50)
            )
            / 50
        )
        words = [
            "other" if position in edited_positions else word
            for position, word in enumerate(notice)
        ]
        rows.append(
            (n, f"{generate_text(n, n)} {' '.join(words)} {generate_text(-n, 30)}")
        )
        expected.append((n, containment if containment >= 0.8 else None))
    result_df = scan_licenses(documents(spark, rows), {"made up": [" ".join(notice)]})
    assert_same_rows(result_df.select("doc_id", "containment"), expected)


def test_handles_multiple_notices_scattered_shingles_and_edge_cases(spark):
    two_licenses = "Released under the MIT License. All rights reserved. Released under the MIT License."
    scattered = f"released under the {generate_text(1, 80)} under the MIT {generate_text(2, 80)} the MIT license"
    rows = [
        (1, two_licenses),
        (1, two_licenses),
        (2, scattered),
        (3, generate_text("long", 250_000) + " all rights reserved"),
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "license", "license_matches", "words"
    )
    result_rows = collect_and_check_conflicting_columns(scan_licenses(docs))
    actual = [
        (row.doc_id, row.license, [match.license for match in row.license_matches])
        for row in result_rows
    ]
    expected = [(1, "MIT", ["MIT", "Proprietary"])] * 2 + [
        (2, None, []),
        (3, "Proprietary", ["Proprietary"]),
    ]
    assert_same_rows(
        actual, expected + [(doc_id, None, []) for doc_id, _ in make_edge_case_rows()]
    )


@pytest.mark.parametrize("length", [3, 6, 30])
def test_banding_miss_rate_stays_within_configured_bound(spark, length):
    notices = {
        str(n): [" ".join(f"n{n}w{position}" for position in range(length))]
        for n in range(150)
    }
    rows = [
        (
            int(n),
            f"{generate_text(n, int(n))} {notice} {generate_text(n + 'after', 20)}",
        )
        for n, (notice,) in notices.items()
    ]
    result_df = scan_licenses(
        documents(spark, rows), notices, BandingConfig(miss_probability=0.2)
    )
    assert result_df.where("license IS NULL").count() <= 150 * 0.2 + 12


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), {"short": ["two words"]})


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
