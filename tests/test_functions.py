"""Edge case tests for column expressions."""

import math
import sys
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fleetroll.functions import dates, labels, numbers, text
from fleetroll.functions.names import normalize_name, make_names_unique

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [result for (result,) in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_squeeze_and_strip_handle_all_unicode_whitespace(check):
    check(
        text.squeeze,
        {f"{space}a{space} b{space}": "a b" for space in WHITESPACE_CHARS}
        | {None: None, " ": ""},
    )
    check(
        text.strip,
        {f"{space} a{space}b {space}": f"a{space}b" for space in WHITESPACE_CHARS},
    )


def test_strip_handles_very_long_internal_whitespace(check):
    padded = "a" + " " * 500_000 + "b"
    check(text.strip, {padded + " ": padded})


def test_null_tokens_require_exact_match(check):
    check(
        text.token_to_null,
        {"NA": None, "": None, "#N/A": None, " NA": " NA", "na": "na", "NAN": "NAN"},
    )


def test_to_number(check):
    valid = {"100": 100.0, "+5.": 5.0, "-.5": -0.5, "6.4e3": 6400.0}
    check(
        numbers.to_number,
        valid
        | dict.fromkeys(
            ["", "TBC", "1,000", "12d", "NaN", "1e999", " 1", "1\n", "１", "."]
        ),
    )


def test_vessel_number(check):
    valid = {"1234": 1234, "1234.0": 1234, "007": 7, "9" * 18: 10**18 - 1}
    check(
        numbers.vessel_number,
        valid | dict.fromkeys([None, "", "-1", "1.00", "1.5", " 1", "1\n", "9" * 19]),
    )


def test_key_to_string(check):
    check(
        numbers.key_to_string,
        {19856749.0: "19856749", 5.0: "5", 2.5: "2.5", None: None},
        "double",
    )
    check(numbers.key_to_string, {19856749: "19856749"}, "bigint")
    check(numbers.key_to_string, {"9856749.0": "9856749", "H1.0": "H1.0", "1E3": "1E3"})


def test_zero_int(check):
    check(numbers.zero_int, {None: 0, 2.9: 2, -2.9: -2, math.nan: 0}, "double")


def test_safe_ratio_rounds_like_numpy(check):
    midpoint_cases = {
        thousandths: np.round(thousandths / 1000, 2)
        for thousandths in range(5, 2000, 10)
    }
    check(lambda value: numbers.safe_ratio(value, lit(1000)), midpoint_cases, "int")
    check(lambda value: numbers.safe_ratio(lit(7), value), {0: 0.0, None: 0.0}, "int")


def test_row_total_propagates_nulls(check):
    check(
        lambda value: numbers.row_total([value, lit(2)]), {1: 3, None: None}, "bigint"
    )


def test_priority_label(spark):
    cases = [
        ("Active", "Y", "Lead", "Active"),
        (" ", "Y", "Lead", " "),
        (None, "Y", "Lead", "transfer"),
        ("", "N", "Sister", "Sister"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        cases, "status string, transfer string, role string, expected string"
    )
    for label, expected in df.select(
        labels.priority_label("status", ["transfer"], "role"), "expected"
    ).collect():
        assert label == expected


def test_typed_date_never_swaps_day_and_month(check):
    valid = {
        "7/19/2020 12:00 AM": date(2020, 7, 19),
        " 2020-02-29 noon": date(2020, 2, 29),
        "1/2/1900": date(1900, 1, 2),
    }
    invalid = ["19/7/2020", "2021-02-29", "2020-2-9", "1/1/2100", "1/1/20201", "2020"]
    check(dates.typed_date, valid | dict.fromkeys(invalid))


def test_serial_to_timestamp(check):
    check(
        dates.serial_to_timestamp,
        {45292.75: datetime(2024, 1, 1, 18), -1.0: None, 1e18: None},
        "double",
    )


def test_normalize_name():
    assert normalize_name(" Approx.  Enrol Fee Â£\t") == "approx.__enrol_fee_â£"


def test_make_names_unique():
    assert make_names_unique(["Gas", "gas", "gas_2", "", "GAS"]) == [
        "Gas",
        "gas_2",
        "gas_2_2",
        "(blank)",
        "GAS_3",
    ]
    assert make_names_unique(["Gas", "gas", "gas"], ignore_case=False) == [
        "Gas",
        "gas",
        "gas_2",
    ]
