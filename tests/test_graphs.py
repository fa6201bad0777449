"""Tests for graph algorithms on long paths, hubs and cycles, and the similarity searches that build their input."""

import itertools
import math
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetroll.operators.graphs import (
    connected_components,
    find_nearest_origin,
    rank_chain_nodes,
)
from fleetroll.operators.neighbours import (
    find_nearest_neighbours,
    find_candidate_neighbours,
)
from fleetroll.operators.similarity import one_edit_groups
from tests.support.by_hand import edit_distance
from tests.support.compare import assert_same_rows
from tests.support.shuffles import get_shuffle_records


def test_connected_components_handles_long_path_hub_and_isolated_nodes(spark):
    edges = [(node, node + 1) for node in range(299)] + [
        (300, node) for node in range(300, 600)
    ]
    edges_df = spark.createDataFrame(edges, "node bigint, other bigint")
    components_df = connected_components(spark.range(602), "id", edges_df)
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("id"), F.max("id"), count("*"))
        .drop("component")
    )
    assert_same_rows(
        stats_df, [(0, 299, 300), (300, 599, 300), (600, 600, 1), (601, 601, 1)]
    )


def test_nearest_origin_breaks_ties_by_lowest_id(spark):
    path = [(node, group_id) for node in range(9) for group_id in (node, node + 1)]
    memberships_df = spark.createDataFrame([*path, (50, 50)], "node int, club int")
    result_df = find_nearest_origin(
        memberships_df, spark.createDataFrame([(0,), (8,), (8,), (99,)], "node int")
    )
    expected = [(node, min(node, 8 - node), 0 if node <= 4 else 8) for node in range(9)]
    assert_same_rows(result_df, [*expected, (99, 0, 99)])


def test_rank_chain_nodes_handles_long_chains_cycles_and_unreachable_branches(spark):
    long_chain = [
        (node, node + 1 if node < 129 else None, node == 1) for node in range(1, 130)
    ]
    cycles = [
        (201, 202, True),
        (202, 203, False),
        (203, 202, False),
        (204, 203, False),
        (300, 300, True),
    ]
    ranked_df = rank_chain_nodes(
        spark.createDataFrame(
            long_chain + cycles, "node int, successor int, is_start boolean"
        )
    )
    expected = [(node, node) for node in range(1, 130)] + [
        (201, 1),
        (202, 2),
        (203, 3),
        (204, None),
        (300, 1),
    ]
    assert_same_rows(ranked_df, expected)


def test_strings_share_a_group_iff_edit_distance_is_one(spark):
    alphabets = {length: "aø𝐀" if length < 5 else "ab" for length in range(9)}
    texts = [
        "".join(chars)
        for length in alphabets
        for chars in itertools.product(alphabets[length], repeat=length)
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, id string"
    )
    groups = one_edit_groups(df, "text", "id").collect()
    actual_pairs = {
        pair for (members,) in groups for pair in itertools.permutations(members, 2)
    }
    assert actual_pairs == {
        pair for pair in itertools.permutations(texts, 2) if edit_distance(*pair) == 1
    }


def test_nearest_neighbours_match_brute_force_on_uniform_and_duplicate_points(
    spark, many_partitions
):
    rng = random.Random(1)
    points = [tuple(rng.uniform(0, 5) for _ in "xyz") for _ in range(2_000)] + [
        (2.0, 2.0, 2.0)
    ] * 1_000
    rows = [
        (point_id, *point, point_id % 4 > 0) for point_id, point in enumerate(points)
    ]
    points_df = spark.createDataFrame(
        rows, "id int, x double, y double, z double, is_candidate boolean"
    )
    actual = find_nearest_neighbours(
        points_df, [], count=3, resolution=0.0002
    ).collect()

    candidates = [point for point_id, point in enumerate(points) if point_id % 4]
    expected_distances = {
        query_id: sorted(
            math.dist(points[query_id], candidate) for candidate in candidates
        )
        for query_id in range(0, 3_000, 4)
    }
    assert len(actual) == 3 * len(expected_distances)
    assert all(
        math.isclose(row.distance, expected_distances[row.id][row.neighbour_rank - 1])
        for row in actual
    )


def test_candidate_pair_count_scales_linearly(spark):
    def count_candidate_pairs(num_points):
        # A tenth of the query points are outliers, simulating ships with a size recorded in the wrong unit.
        coord_exprs = (
            "rand(1) + if(id % 40 = 0, 7, 0) AS x",
            "rand(2) AS y",
            "rand(3) AS z",
        )
        points_df = spark.range(num_points, numPartitions=1).selectExpr(
            "id", *coord_exprs, "id % 4 > 0 AS is_candidate"
        )
        return find_candidate_neighbours(
            points_df, [], count=3, resolution=0.0002
        ).count()

    assert count_candidate_pairs(20_000) < 13 * count_candidate_pairs(2_000)


def test_shuffle_records_per_query_point_are_bounded(spark, shuffled_joins):
    coord_exprs = "rand(1) + if(id % 41 = 0, 7, 0) AS x", "rand(2) AS y", "rand(3) AS z"
    points_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", *coord_exprs, "id % 2 = 0 AS is_candidate"
    )
    assert (
        get_shuffle_records(
            find_nearest_neighbours(points_df, [], count=3, resolution=0.0002)
        )
        < 30 * 10_000
    )


def test_equidistant_neighbours_in_different_cells_are_ranked_by_id(spark):
    lattice = [
        tuple(map(float, point)) for point in itertools.product(range(9), repeat=3)
    ] + [(90.0, -40.0, 3.0)]
    rows = [
        (None, point_id, *point, point_id % 3 > 0)
        for point_id, point in enumerate(lattice)
    ]
    rows += [("few", 1_000, 0.0, 0.0, 0.0, False), ("few", 1_001, 1.0, 0.0, 0.0, True)]
    rows += [("none", 1_002, 0.0, 0.0, 0.0, False)]
    points_df = spark.createDataFrame(
        rows, "kind string, id int, x double, y double, z double, is_candidate boolean"
    )

    expected = [(1_000, 1, 1_001, 1.0)]
    for query_id in range(0, len(lattice), 3):
        squared_dists = [
            sum((a - b) ** 2 for a, b in zip(lattice[query_id], point))
            for point in lattice
        ]
        nearest = sorted(
            (squared_dist, candidate_id)
            for candidate_id, squared_dist in enumerate(squared_dists)
            if candidate_id % 3
        )[:3]
        expected += [
            (query_id, rank, candidate_id, math.sqrt(squared_dist))
            for rank, (squared_dist, candidate_id) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(points_df, ["kind"], count=3, resolution=0.0002),
        expected,
    )
