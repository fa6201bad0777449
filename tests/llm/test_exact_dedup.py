"""Tests for exact deduplication, using dictionary-based grouping as the reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetroll.llm.exact_dedup import (
    drop_exact_duplicates,
    sketch_frequent_digests,
    mark_exact_duplicates,
)
from fleetroll.workspace import materialize
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    sort_by_id_and_text,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\nb",
    " a b",
    "\na b",
    "a b ",
    "a\u00a0b",
    "A b",
    "a\x1cb",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *(
        (100 + n, "the hot text" if n % 3 == 0 else generate_text(n % 70, 5))
        for n in range(300)
    ),
    *make_edge_case_rows(),
]


def compute_expected(rows):
    groups = defaultdict(list)
    for doc_id, text in sort_by_id_and_text(rows):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    return [
        (doc_id, text, group[0][0], len(group), rank == 0, digest)
        for digest, group in groups.items()
        for rank, (doc_id, text) in enumerate(group)
    ]


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_marks_duplicates_regardless_of_heavy_hitter_count(spark, counters):
    marked_rows = collect_and_check_conflicting_columns(
        mark_exact_duplicates(
            add_conflicting_columns(documents(spark, ROWS), "kept", "Group_Size"),
            counters,
        )
    )
    actual = [
        (r.doc_id, r.text, r.keep_id, r.group_size, r.kept, r.text_sha256)
        for r in marked_rows
    ]
    assert_same_rows(actual, compute_expected(ROWS))


def test_drops_duplicates_and_preserves_all_columns(spark):
    docs_df = add_conflicting_columns(documents(spark, ROWS), "keep_key")
    deduplicated_df = drop_exact_duplicates(docs_df, counters=4)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in collect_and_check_conflicting_columns(deduplicated_df)],
        [row[:2] for row in compute_expected(ROWS) if row[4]],
    )


def test_sketch_error_bound_holds_across_blocks(spark):
    rng, counters = random.Random(1), 5
    digests = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    digests_df = materialize(spark.createDataFrame(zip(digests), "digest long"))
    sketch = dict(sketch_frequent_digests(digests_df, counters).collect())
    assert 0 < len(sketch) <= counters
    for digest, count in Counter(digests).items():
        assert 0 <= count - sketch.get(digest, 0) <= len(digests) / (counters + 1)


def test_empty_input(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
