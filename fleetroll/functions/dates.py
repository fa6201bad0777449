"""Parsing and arithmetic for source date formats. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    make_dt_interval,
    map_from_arrays,
    regexp_extract,
    to_date,
    trim,
    trunc,
    try_element_at,
    when,
)

from fleetroll.functions.text import normalize_label

SECONDS_PER_DAY = 86_400

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_ISO_DATE = r"\A((?:19|20)[0-9]{2})-([0-9]{2})-([0-9]{2})(?: |\z)"
_MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/((?:19|20)[0-9]{2})(?: |\z)"


def typed_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date in 1900-2099, ignoring text after a space; null if invalid."""
    trimmed = trim(text)
    month, day, year = (
        regexp_extract(trimmed, _MONTH_FIRST_DATE, group) for group in (1, 2, 3)
    )
    iso_text = when(year != "", concat_ws("-", year, month, day))
    return iso_text.otherwise(regexp_extract(trimmed, _ISO_DATE, 0)).try_cast("date")


def parse_month(text: Column | str) -> Column:
    """Parse an English month name, three-letter abbreviation or month number to 1-12; null if invalid."""
    month_by_alias = {
        alias: number
        for number, name in enumerate(MONTH_NAMES, start=1)
        for alias in (name, name[:3], str(number), f"{number:02d}")
    }
    lookup = map_from_arrays(
        lit(list(month_by_alias)), lit(list(month_by_alias.values()))
    )
    return try_element_at(lookup, normalize_label(text))


def serial_to_timestamp(serial: Column) -> Column:
    """Convert an Excel serial date, including fractional days, to a timestamp up to the year 9999."""
    rounded = F.round(serial * SECONDS_PER_DAY)
    seconds = when(
        (serial >= 0) & (rounded < 2_958_466 * SECONDS_PER_DAY), rounded.cast("bigint")
    )
    return expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + make_dt_interval(secs=seconds)


def is_year_month(build_date: Column) -> Column:
    """Check whether a build date is ``yyyyMM`` with a four-digit year and a valid month; false for null."""
    return coalesce(
        build_date.between(100001, 999912) & (build_date % 100).between(1, 12),
        lit(False),
    )


def build_year(build_date: Column) -> Column:
    """Extract the year from a build date without validating the month; null unless the date has six digits."""
    return when(build_date.between(100000, 999999), floor(build_date / 100).cast("int"))


def to_month_index(build_date: Column) -> Column:
    """Convert a build date to months since year 0, for date differences; null unless the date has six digits."""
    return build_year(build_date) * 12 + build_date % 100


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return seconds_between(
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col(timestamp_col)
    ).cast("bigint")
