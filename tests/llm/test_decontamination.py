"""Tests for winnowing-based decontamination, using a brute-force search of all item windows as the reference."""

import random
import re
from collections import defaultdict

import pytest

from fleetroll.llm.decontamination import find_contamination
from tests.llm.corpora import (
    ascii_lower,
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def assert_matches_reference(spark, rows, items, window=10, gram=6):
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_words", "item_ids", "contaminated"
    )
    result = collect_and_check_conflicting_columns(
        find_contamination(
            docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), window, gram
        )
    )
    hit_positions = [
        [pos for span in row.hit_spans for pos in range(*span)] for row in result
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_hit, positions, r.item_ids, r.contaminated)
        for r, positions in zip(result, hit_positions)
    ]
    assert_same_rows(actual, list(compute_expected(rows, items, window)))
    return result


def test_detects_injected_passages_and_handles_edge_cases(spark):
    item_words = generate_text("item", 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (2, "Tiny, odd ITEM"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (None, "nameless"),
        (5, "é " * 12),
        (6, " ".join(generate_text("long", 250_000).split()[-10:])),
    ]
    texts = [
        " ".join(item_words[:9]),
        "-".join(item_words[3:13]).upper(),
        f"{generate_text(1, 40)} {' '.join(item_words[:12])} gap {' '.join(item_words[12:])}",
        "a tiny odd item, tiny odd",
        "item Nameless",
        "é " * 9 + "É " + "é " * 25,
    ]
    result = assert_matches_reference(
        spark, [*enumerate(texts), (1, texts[1]), *make_edge_case_rows()], items
    )
    assert sum(row.contaminated for row in result) == 7


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (10, 1), (7, 7), (8, 3)])
def test_handles_hash_ties_from_two_word_vocabulary(spark, window, gram):
    rng = random.Random(window + gram)

    def make_random_text(min_words, max_words):
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    assert_matches_reference(
        spark,
        [(n, make_random_text(0, 60)) for n in range(150)],
        [(n, make_random_text(6, 16)) for n in range(8)],
        window,
        gram,
    )


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("fleetroll.llm.decontamination._MAX_SIEVE_BITS", 64)
    assert_matches_reference(
        spark,
        [(n, generate_text(n, 60)) for n in range(40)],
        [(n, generate_text(n, 25)) for n in range(30, 90)],
    )


def test_empty_inputs(spark):
    assert_matches_reference(spark, [], [(1, "an item")])
    assert_matches_reference(spark, [(1, "a text")], [])
