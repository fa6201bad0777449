"""Tests for the metric-space similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetroll.llm.jaccard import voronoi
from fleetroll.llm.jaccard.components import label_components
from fleetroll.llm.jaccard.join import (
    SimilarityConfig,
    find_similar_pairs,
    cluster_near_duplicates,
)
from fleetroll.llm.jaccard.regions import OPEN, Region, JaccardSpace
from fleetroll.llm.jaccard.shingles import ShingleSets
from fleetroll.llm.jaccard.voronoi import PartitioningConfig
from tests.llm.corpora import (
    ascii_lower,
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

# Small enough that the near-duplicate groups below are partitioned over several levels of Spark jobs.
SMALL_TASK_PARTITIONING = PartitioningConfig(pivots=4, task_load=8000)


def generate_near_duplicates(seed, num_texts):
    """Generate texts by mutating earlier ones, forming chains and clusters with pairs near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed} {length}", length) for length in (3, 9, 25, 60, 90, 140)
    ]
    while len(texts) < num_texts:
        texts.append(edited(rng.choice(texts), rng.random(), rng.randint(0, 3)))
    rng.shuffle(texts)
    return texts


def shingles(text, size):
    words = split_at_space(ascii_lower(text))
    return frozenset(
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def all_links(shingle_sets, threshold):
    nonempty_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in nonempty_pairs
    )
    scored_pairs = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return {
        (a, b): similarity
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    }


def compute_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def join_in_one_task(texts, threshold, emit_all_pairs, num_pivots):
    space = JaccardSpace(
        np.arange(len(texts)),
        ShingleSets.of_texts(pa.array(texts), 3),
        threshold,
        emit_all_pairs,
    )
    edge_batches = space.join(
        Region(np.arange(len(texts)), np.ones(len(texts), bool), OPEN, 0), num_pivots
    )
    return {
        (min(a, b), max(a, b)) for edges in edge_batches for a, b, _ in edges.tolist()
    }


@pytest.mark.parametrize("seed", range(12))
def test_region_partitioning_preserves_edges_and_components(seed):
    texts = generate_near_duplicates(seed, 250)
    threshold = Fraction(14 + seed % 6, 20)
    num_pivots = [2, 5, 16, 64][seed % 4]
    expected_edges = all_links([shingles(text, 3) for text in texts], threshold).keys()
    assert join_in_one_task(texts, threshold, True, num_pivots) == expected_edges
    spanning_edges = join_in_one_task(texts, threshold, False, num_pivots)
    assert spanning_edges <= expected_edges and compute_component_labels(
        250, spanning_edges
    ) == compute_component_labels(250, expected_edges)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(monkeypatch):
    comparison_counts = []
    original_overlaps = ShingleSets.overlaps
    monkeypatch.setattr(
        ShingleSets,
        "overlaps",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_overlaps(*args),
    )
    texts = [edited(generate_text("base", 200), n, 1 + n % 2) for n in range(4000)]
    assert set(
        compute_component_labels(
            4000, join_in_one_task(texts, Fraction(17, 20), False, 16)
        )
    ) == {0}
    assert sum(comparison_counts) < 2 * len(texts)


@pytest.mark.parametrize(
    ("similarity", "partitioning"),
    [
        (SimilarityConfig(4, 0.85), PartitioningConfig()),
        (SimilarityConfig(5, 0.8), SMALL_TASK_PARTITIONING),
    ],
)
def test_clusters_match_brute_force(spark, similarity, partitioning):
    short_rows = [
        (700, "One two"),
        (701, " one\tTWO\n"),
        (702, "one two three"),
        (703, "É"),
        (704, "é"),
    ]
    rows = sort_by_id_and_text(
        [
            *enumerate(generate_near_duplicates("classes", 400)),
            *short_rows,
            *make_edge_case_rows(),
        ]
    )
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    labels = compute_component_labels(
        len(rows), all_links(shingle_sets, similarity.fraction)
    )
    component_sizes = Counter(labels)
    expected = [
        (
            rows[n][0],
            len(shingle_sets[n]),
            rows[labels[n]][0],
            component_sizes[labels[n]],
            labels[n] == n,
        )
        for n in range(len(rows))
    ]

    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_shingles", "kept", "component", "representative"
    )
    actual = collect_and_check_conflicting_columns(
        cluster_near_duplicates(docs_df, similarity, partitioning)
    )
    assert_same_rows(
        [
            (r.doc_id, r.n_shingles, r.component_id, r.component_size, r.kept)
            for r in actual
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "partitioning"),
    [
        (0.85, SMALL_TASK_PARTITIONING),
        (0.4, PartitioningConfig()),
        (1, PartitioningConfig()),
    ],
)
def test_similar_pairs_match_brute_force(spark, threshold, partitioning):
    tokens = [str(n) for n in range(21)]
    boundary_texts = [" ".join(tokens), " ".join(tokens[:18]), " ".join(tokens[4:])]
    texts = [*boundary_texts, *generate_near_duplicates("pairs", 200)]
    similarity = SimilarityConfig(2, threshold)
    shingle_sets = [shingles(text, 2) for text in texts]
    representatives = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    edges = all_links(shingle_sets, similarity.fraction)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, list(enumerate(texts))), similarity, partitioning
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b, float(s))
            for (a, b), s in edges.items()
            if representatives[a] == a and representatives[b] == b
        ],
    )
    assert_same_rows(membership_df, list(enumerate(representatives)))


def test_template_pages_and_star_cluster_need_one_partitioning_level(
    spark, monkeypatch
):
    level_dfs = []
    original_partitioner = voronoi._deal
    monkeypatch.setattr(
        voronoi,
        "_deal",
        lambda *args: level_dfs.append(original_partitioner(*args)) or level_dfs[-1],
    )
    original = generate_text("original", 100)
    template = generate_text("template", 100)
    near_duplicates = [
        (n, f"{original} {' '.join(f'{n}.{pos}' for pos in range(20))}")
        for n in range(300)
    ]
    pages = [
        (n, f"{template} {' '.join(f'{n}.{pos}' for pos in range(20))}")
        for n in range(1000, 1300)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*near_duplicates, (500, original), *pages]),
        partitioning=SMALL_TASK_PARTITIONING,
    )
    expected = [(n, 0) for n in (*range(300), 500)] + [(n, n) for n, _ in pages]
    assert_same_rows(clusters_df.select("doc_id", "component_id"), expected)
    assert len(level_dfs) == 1 and level_dfs[0].count() < 350


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(150)]
    star = [(200, n) for n in range(201, 330)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
    ]
    labels = dict(
        label_components(
            spark.createDataFrame(edges, "node long, other long"), edges_per_task=70
        ).collect()
    )
    expected_labels = compute_component_labels(600, edges)
    assert labels.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert all(
        expected_labels[label] == expected_labels[node]
        and label == labels[expected_labels[node]]
        for node, label in labels.items()
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
