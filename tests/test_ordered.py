"""Tests that range-partitioned windows match standard windows while spreading a skewed key across tasks."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    last,
    lit,
    row_number,
    sort_array,
)

from fleetroll.operators.neighbours import sorted_neighbourhood_pairs
from fleetroll.operators.ordered import RangePartitionedWindow, exact_order_statistics
from tests.support.compare import assert_same_rows
from tests.support.shuffles import get_shuffle_records

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return rows skewed towards the null key, with ``mark`` sparse enough to be all null in some partitions."""
    return spark.range(3_000).selectExpr(
        "if(id % 3 = 0, id % 50, NULL) AS key",
        "nullif(id * 7919 % 3000, 0) AS position",
        "id % 11 - 5 AS term",
        "if(id % 1100 = 7 OR id % 300 = 0, id, NULL) AS mark",
    )


def test_splits_skewed_key_across_partitions(rows):
    sizes = (
        RangePartitionedWindow.of(rows, ["key"], ["position"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize("keys", [["key"], []])
def test_matches_standard_window_functions(rows, keys):
    range_window = (
        RangePartitionedWindow.of(rows, keys, ["position"])
        .running_sums({"n": lit(1), "sum": col("term")})
        .stored()
    )
    actual = (
        range_window.previous("before", col("mark"))
        .following("after", col("mark"))
        .rows
    )

    window = Window.partitionBy(*keys).orderBy("position")
    expected = rows.select(
        "*",
        row_number().over(window),
        F.sum("term").over(window),
        last("mark", True).over(window.rowsBetween(-3_000, -1)),
        first("mark", True).over(window.rowsBetween(1, 3_000)),
    )
    assert_same_rows(actual, expected)


def test_exact_order_statistics(rows):
    rank_fns = {
        "least": lambda size: lit(1),
        "third": lambda size: size / 3,
        "greatest": lambda size: size,
    }
    values = dict(rows.groupBy("key").agg(sort_array(collect_list("term"))).collect())
    expected = [
        (key, terms[0], terms[math.ceil(len(terms) / 3) - 1], terms[-1])
        for key, terms in values.items()
    ]
    assert_same_rows(exact_order_statistics(rows, ["key"], "term", rank_fns), expected)


@pytest.mark.parametrize(
    ("offer", "reach"), [("mark", 2), ("if(term > -3, position, NULL)", 3)]
)
def test_sorted_neighbourhood_pairs_span_partitions(rows, offer, reach):
    input_df = rows.select("key", "position", expr(offer).alias("offer"))
    actual = sorted_neighbourhood_pairs(
        input_df, ["key"], ["position"], col("offer"), lit(True), reach
    )

    numbered_df = input_df.withColumn(
        "passed", count("offer").over(Window.partitionBy("key").orderBy("position"))
    )
    candidates = numbered_df.dropna(subset="offer").selectExpr(
        "key AS its_key", "offer AS neighbour", "passed AS number"
    )
    join_condition = expr(
        f"key <=> its_key AND abs((number - 1) DIV {reach} - passed DIV {reach}) <= 1"
    )
    assert_same_rows(
        actual,
        numbered_df.join(candidates, join_condition).select(
            *input_df.columns, "neighbour"
        ),
    )


def test_sorted_neighbourhood_replicates_only_partition_boundary_rows(rows):
    pairs = sorted_neighbourhood_pairs(
        rows, ["key"], ["position"], col("term"), lit(True), 2
    )
    assert get_shuffle_records(pairs) < 1.2 * 3_000
