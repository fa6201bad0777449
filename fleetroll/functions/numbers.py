"""Numeric parsing and arithmetic helpers for reports."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    try_divide,
    typeof,
    when,
    zeroifnull,
)

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) <= sys.float_info.max


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null. The register uses 0 for unknown values."""
    return when((number > 0) & is_finite(number), number)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Other input, such as ``12d`` or ``1,000``, returns null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)


def to_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse up to 18 digits with an optional minus sign and spreadsheet-style ``.0`` suffix; null if invalid."""
    return regexp_extract(text, r"\A(-?[0-9]{1,18})(?:\.0)?\z", 1).try_cast("bigint")


def vessel_number(text: Column | str) -> Column:
    """Parse a vessel number like :func:`parse_whole_number`, but unsigned. ``1234`` and ``1234.0`` are equivalent."""
    return regexp_extract(text, r"\A([0-9]{1,18})(?:\.0)?\z", 1).try_cast("bigint")


def key_to_string(key: Column) -> Column:
    """Cast a join key to string, formatting whole numbers as plain digits regardless of the source type."""
    text = key.cast("string")
    # Doubles of ten million or more are formatted in scientific notation.
    number = when(typeof(key).isin("double", "float"), text.try_cast("decimal(38,18)"))
    digits = when(number == floor(number), floor(number).cast("string"))
    return coalesce(digits, regexp_replace(text, r"\A(-?[0-9]+)\.0\z", "$1"))


def zero_int(number: Column) -> Column:
    """Cast to bigint, truncating toward zero. Return 0 for null or values that cannot be cast, such as NaN."""
    return zeroifnull(number.try_cast("bigint"))


def total(value: Column, where: Column | None = None) -> Column:
    """Sum the non-null values across rows matching ``where``, returning 0 if there are none."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def array_sum(counts: Column) -> Column:
    """Sum an array of counts; null if the array or any element is null."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def row_total(count_cols: Iterable[Column | str]) -> Column:
    """Sum count columns row-wise; null if any is null, as for a row missing from a crosstab."""
    return array_sum(array(*count_cols))


def split_at_cap(count: Column, cap: Column) -> tuple[Column, Column]:
    """Split ``count`` into the amount up to ``cap`` and the excess."""
    capped = least(count, cap)
    return capped, count - capped


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimal places (half-even after scaling by 100); 0 if the denominator is zero."""
    return rint(coalesce(try_divide(numerator, denominator), lit(0.0)) * 100) / 100
