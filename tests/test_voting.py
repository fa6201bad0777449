"""Tests that modes are consistent for unique, duplicate and hot keys, and that unique-key rows are not shuffled."""

import math

import pytest

from fleetroll.operators.voting import commonest_values
from tests.support.compare import assert_same_rows
from tests.support.shuffles import get_shuffle_records


@pytest.mark.parametrize("copies", [1, 20])
def test_returns_mode_of_each_column_per_key(spark, copies):
    rows = [
        (1, "b", math.nan),
        (1, "b", math.nan),
        (1, "a", 1.0),
        (2, "é", math.nan),
        (2, "z", 5.0),
    ]
    rows += [(None, None, None), (None, None, None), (None, "", None), (3, None, 2.0)]
    modes_df = commonest_values(
        spark.createDataFrame(rows * copies, "id bigint, name string, size double"),
        "id",
    )
    assert_same_rows(
        modes_df, [(1, "b", math.nan), (2, "z", 5.0), (None, "", None), (3, None, 2.0)]
    )


def test_rows_with_unique_keys_are_not_shuffled(spark, shuffled_joins):
    df = spark.range(10_000).selectExpr(
        "id % 9800 AS key", "id % 7 AS size", "md5(string(id)) AS name"
    )
    assert get_shuffle_records(commonest_values(df, "key")) < 2_000
