"""Tests for source mixing: per-source targets against an iterative reference allocation, and sampling properties."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import get, lit

from fleetroll.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    split_at_space,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SOURCES = (
    ["B"] * 40
    + ["a"] * 3
    + ["b"] * 10
    + ["é"] * 1
    + ["\U0001f600"] * 6
    + ["\uffff"] * 8
    + [None] * 5
)
ROWS = [
    (n, generate_text(n, 5 + n % 40), "aa", SOURCES[n % len(SOURCES)])
    for n in range(900)
]
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: max_epochs * size
            for s, size in sizes.items()
            if s not in capped and budget_per_weight * weights[s] > max_epochs * size
        }
        if not over_cap:
            return {
                source: capped.get(source, budget_per_weight * weights[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.mark.parametrize(
    "extra",
    [
        [],
        [(*row, None, "b") for row in make_edge_case_rows()]
        + [(8000, None, None, "empty")],
    ],
)
def test_sampled_size_is_close_to_target_for_each_source(spark, extra, many_partitions):
    docs = add_conflicting_columns(
        documents(spark, ROWS + extra), "size", "taken", "copies", "weight", "draw"
    )
    plan = collect_and_check_conflicting_columns(
        plan_mix(docs, assign_round_robin_weights(docs, [3, 1, 2]), 1.5, 2)
    )
    assert len(plan) == len(ROWS + extra) and all(
        row.size == len(split_at_space(row.text)) for row in plan
    )

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_allocation(
        sizes,
        {s: [3, 1, 2][n % 3] for n, s in enumerate(sorted_sources)},
        1.5 * sum(sizes.values()),
        2,
    )
    for source, rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        full_epochs = int(targets[source] / sizes[source]) if sizes[source] else 0
        assert all(
            full_epochs <= row.copies <= min(full_epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in rows
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    def run_mix(num_partitions, seed):
        docs = documents(spark, ROWS, num_partitions)
        plan = plan_mix(
            docs, assign_round_robin_weights(docs, [3, 1, 2]), 1.5, 2, seed=seed
        )
        return sorted(apply_mix_plan(plan).select("doc_id", "epoch").collect())

    baseline = run_mix(1, 0)
    assert baseline == run_mix(7, 0) != run_mix(7, 1) and len(set(baseline)) == len(
        baseline
    ) > len(ROWS)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source", "int(id % 4) AS kind"
    )
    quality = get(lit([1.0, 4.0, None, float("nan")]), "kind")
    counts = Counter(
        row.kind
        for row in apply_mix_plan(
            plan_mix(docs, assign_round_robin_weights(docs, [1]), 0.05, 1, quality)
        ).collect()
    )
    assert (
        counts.keys() == {0, 1}
        and counts.total() == 1000
        and 3.2 < counts[1] / counts[0] < 4.4
    )


def test_excludes_sources_without_weight_and_respects_max_epochs(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("b", 0.0), ("B", None), ("unknown", 5.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(documents(spark, ROWS), weights, total_share=1.0, max_epochs=3)
    assert_same_rows(
        plan.selectExpr("source <=> 'a'", "copies").distinct(), [(True, 3), (False, 0)]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert apply_mix_plan(
        plan_mix(docs, assign_round_robin_weights(docs, [1]))
    ).isEmpty()
