"""Example-based tests for the column, join, aggregate and crosstab operators."""

from collections import Counter
from datetime import date

import pytest

from fleetroll.config import MANAGER_KEY, SHEET_KEY
from fleetroll.operators import aggregates, cleaning, columns, crosstab, joins
from fleetroll.operators.groups import assign_sister_roles
from fleetroll.operators.profiling import narrow_types
from fleetroll.registry import sql_definitions
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shuffles import get_shuffle_bytes


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="b, c"):
        columns.select_columns(
            spark.createDataFrame([], "a int, B int"), ["a", "b", "c"]
        )


def test_normalize_column_names_rejects_collisions(spark):
    assert columns.normalize_column_names(
        spark.createDataFrame([], "` A.b c` int")
    ).columns == ["a.b_c"]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_column_names(spark.createDataFrame([], "`A b` int, a_b int"))


def test_deduplicates_rows_that_match_after_cleaning(spark):
    df = spark.createDataFrame(
        [("  A \t B ", None, None), ("A B", 0, None)],
        "`a.name` string, fee int, day date",
    )
    assert_same_rows(
        aggregates.distinct_rows(cleaning.clean_cells(df)), [("A B", 0, None)]
    )


def test_strip_skips_missing_and_numeric_columns(spark):
    df = spark.createDataFrame([(" a ", " b ", 1)], "a string, b string, fee int")
    assert_same_rows(
        cleaning.strip_columns(df, ["a", "fee", "absent"]), [("a", " b ", 1)]
    )


def test_infers_types_from_all_values(spark):
    rows = [("0", "0", "0", "1"), ("7", "2147483648", "TBC", "01")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert [dtype for _, dtype in narrow_types(df, keep_text=["d"]).dtypes] == [
        "int",
        "double",
        "string",
        "string",
    ]


def test_join_is_null_safe_and_keeps_left_column(spark):
    left = spark.createDataFrame(
        [(None, None), (1, "left"), (2, "alone")], "`a.key` bigint, name string"
    )
    right = spark.createDataFrame(
        [(None, "x", 1), (1, "y", 2), (1, "z", 3)], "`a.key` bigint, name string, n int"
    )
    assert_same_rows(
        joins.join_on(left, right, ["a.key"]),
        [(None, None, 1), (1, "left", 2), (1, "left", 3)],
    )


def test_join_distinguishes_null_positions_in_composite_keys(spark):
    left, right = (
        spark.createDataFrame([row], "a int, b int") for row in [(1, None), (None, 1)]
    )
    assert joins.join_on(left, right, ["a", "b"]).isEmpty()


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        joins.join_on(
            spark.createDataFrame([], "key int"),
            spark.createDataFrame([], "key bigint"),
            ["key"],
        )


def test_natural_self_join_squares_duplicate_counts(spark):
    df = spark.createDataFrame(
        [(1, None)] * 3 + [(2, date(2024, 1, 1))], "a int, b date"
    )
    assert_same_rows(
        aggregates.repeat_rows(joins.natural_join(df, df)),
        [(1, None)] * 9 + [(2, date(2024, 1, 1))],
    )


def test_repeat_rows_across_chunk_boundaries(spark):
    counts = [(count, count) for count in (1, 9_999, 10_000, 10_001, 250_000)]
    repeated_df = aggregates.repeat_rows(
        spark.createDataFrame(counts, "n int, copies bigint")
    )
    assert_same_rows(aggregates.count_occurrences(repeated_df), counts)


def test_fallback_lookup_treats_zero_price_as_match(spark):
    prices = spark.createDataFrame(
        [("transfer", 0), ("Ferry", 9), (None, 5)], "label string, price bigint"
    )
    cases = [
        ("transfer", "Ferry", 0, "kind"),
        ("Active", "Ferry", 9, "ship"),
        (None, "ferry", 0, "default"),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "kind string, ship string")
    assert_same_rows(
        joins.fallback_lookup(df, prices, ["kind", "ship"], "fee", "source"), cases
    )


def test_sister_roles(spark):
    groups = {
        1: [(None, "Lead")],
        2: [(201001, "Lead"), (201201, "Sister")],
        3: [(201001, "Lead"), (201001, "Lead")],
        4: [(201001, "Lead"), (None, "Sister")],
        5: [(None, "Sister"), (None, "Sister")],
        6: [(201001, "Lead"), (201101, "Lead"), (201201, "Sister")],
        7: [(None, "Lead"), (201201, "Sister"), (201201, "Sister")],
        None: [(201001, None)],
    }
    expected = [
        (group, dob, group and len(ships), role)
        for group, ships in groups.items()
        for dob, role in ships
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "glimo bigint, dob bigint"
    )
    assert_same_rows(assign_sister_roles(df, "glimo", "dob"), expected)


def test_crosstab_dynamic(dataset):
    rows = [
        row
        for row in dataset.rows("office_detail")
        if None not in map(row.get, (*MANAGER_KEY, "class1"))
    ]
    classes = sorted({row["class1"] for row in rows})
    counts = {
        key: Counter(row["class1"] for row in group)
        for key, group in group_rows(rows, *MANAGER_KEY).items()
    }
    expected = [
        (*key, *(counter[label] for label in classes))
        for key, counter in counts.items()
    ]
    assert_same_rows(dataset.query("crosstab_dynamic"), expected)


def test_outer_join_crosstabs(dataset):
    pivot_cols = ["ship_type_profile_main", "classgroup"]
    rows = [
        row for row in dataset.rows("sheet_rows") if None not in map(row.get, SHEET_KEY)
    ]
    labels = [
        (col, label)
        for col in pivot_cols
        for label in sorted({row[col] for row in rows} - {None})
    ]
    groups = group_rows(rows, *SHEET_KEY).items()
    counts = {
        key: Counter((col, row[col]) for row in group for col in pivot_cols)
        for key, group in groups
    }
    expected = [
        (*key, *(counter[label] for label in labels))
        for key, counter in counts.items()
        if counter.keys() & labels
    ]
    assert_same_rows(dataset.query("outer_join_crosstabs"), expected)


def test_order_report(dataset):
    assert collect_rows(dataset.query("order_report")) == collect_rows(
        dataset.sql(sql_definitions()["order_report"])
    )


def test_crosstab_labels_are_case_sensitive(spark):
    df = spark.createDataFrame(
        [("k", "gas"), ("k", "Gas"), ("k", "Gas"), ("k", "key")],
        "key string, label string",
    )
    (row,) = crosstab.crosstab_dynamic(df, ["key"], "label").collect()
    assert row.asDict() == {"key": "k", "Gas": 2, "gas_2": 1, "key_2": 1}


def test_crosstab_rejects_too_many_pivot_values(spark, settings):
    settings({crosstab.PIVOT_MAX_VALUES_SETTING: "5"})
    with pytest.raises(ValueError, match="over 5 columns"):
        crosstab.crosstab_dynamic(
            spark.range(6).selectExpr("1 AS key", "id"), ["key"], "id"
        )


def test_join_adds_no_shuffle_overhead_to_right_side(spark, shuffled_joins):
    left, right = spark.range(10), spark.range(2_000)
    assert (
        get_shuffle_bytes(joins.join_on(left, right, ["id"]))
        == get_shuffle_bytes(left.join(right, "id")) + 8 * 10
    )
