"""Tests that the ``sieve`` membership filter preserves all rows and has no false negatives, even when saturated."""

import pytest

from fleetroll.operators.sieve import sieve
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("words", [1, 1_000])
def test_filter_has_no_false_negatives(spark, words):
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 0) AS key")
    is_member = "key IS NULL OR key % 10 = 0"
    unmatched_df, candidates_df = sieve(df, df.where(is_member), "key", words)
    assert unmatched_df.count() > 200 and unmatched_df.where(is_member).isEmpty()
    assert_same_rows(unmatched_df.union(candidates_df), df)
