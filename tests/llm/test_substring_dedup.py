"""Tests for super-k-mer substring deduplication against a reference that tracks all windows in a single set."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetroll.llm.substring_dedup import (
    WindowConfig,
    _find_duplicate_windows,
    find_heavy_minimisers,
    remove_repeated_passages,
)
from fleetroll.llm.words import SPLIT_AT_SPACE, TokenizedTexts
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    edited,
    sort_by_id_and_text,
    make_edge_case_rows,
    generate_text,
    split_at_space,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PASSAGE = generate_text("passage", 60)
SHARED_PASSAGE_ROWS = [
    (
        n,
        f"{generate_text(n, n % 30)}\n{edited(PASSAGE, n, n % 3)}\t {generate_text(-n - 1, n % 7)}",
    )
    for n in range(120, 0, -1)
]


def compute_expected(rows, size):
    seen = set()
    for doc_id, text in sort_by_id_and_text(rows):
        words, removed_positions = split_at_space(text), set()
        for start in range(len(words) - size + 1):
            if (window := " ".join(words[start : start + size])) in seen:
                removed_positions.update(range(start, start + size))
            seen.add(window)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), text is None, " ".join(retained_words)


def assert_matches_reference(spark, rows, window_config):
    docs = add_conflicting_columns(documents(spark, rows), "n_words", "removed_spans")
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [position for span in row.removed_spans for position in range(*span)],
            row.text is None,
            " ".join(split_at_space(row.text)),
        )
        for row in collect_and_check_conflicting_columns(
            remove_repeated_passages(docs, window_config)
        )
    ]
    assert_same_rows(actual, list(compute_expected(rows, window_config.size)))


@pytest.mark.parametrize(
    "windows", [WindowConfig(), WindowConfig(minimiser=2, bucket_windows=30, passes=3)]
)
def test_handles_shared_passages_and_edge_cases(spark, windows, many_partitions):
    assert_matches_reference(
        spark,
        [
            *SHARED_PASSAGE_ROWS,
            (500, "again " * 70),
            (501, PASSAGE.upper()),
            *make_edge_case_rows(),
        ],
        windows,
    )


@pytest.mark.parametrize(
    "windows", [WindowConfig(9, 3, 50, 1), WindowConfig(1, 1), WindowConfig(8, 8)]
)
def test_handles_ties_from_two_word_vocabulary(spark, windows):
    rng = random.Random(windows.size)
    assert_matches_reference(
        spark,
        [(n, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(60)],
        windows,
    )


def test_preserves_whitespace_in_retained_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\ta  b\nc\n\ny \n"), (3, "a b c")])
    result_df = remove_repeated_passages(docs, WindowConfig(3, 2))
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, "a b c"), (2, " x\ty \n"), (3, "")]
    )


def test_finds_heavy_minimisers_in_common_passage(spark):
    assert (
        0
        < len(
            find_heavy_minimisers(
                documents(spark, SHARED_PASSAGE_ROWS), WindowConfig(bucket_windows=200)
            )
        )
        < 20
    )


def test_hash_collisions_do_not_cause_false_duplicates():
    tokenized = TokenizedTexts(pa.array(["a b c a b"]), SPLIT_AT_SPACE)
    window_starts = np.arange(4)
    is_duplicate = _find_duplicate_windows(
        tokenized,
        window_starts,
        2,
        np.zeros(4, np.uint64),
        np.zeros(4, int),
        window_starts,
    )
    assert is_duplicate.tolist() == [False, False, False, True]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], WindowConfig())
