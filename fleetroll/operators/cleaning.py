"""Row filtering, null filling and whitespace normalization."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import NumericType, StringType

from fleetroll.functions.names import named
from fleetroll.functions.predicates import equals
from fleetroll.functions.text import squeeze, strip


def filter_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column in ``filters`` equals its given value."""
    for column, value in filters.items():
        df = df.where(named(column) == value)
    return df


def filter_not_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` differs from ``value`` or is null."""
    return df.where(~equals(column, value))


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls in numeric and string columns with zero. Dates have no zero value and stay null."""
    return df.withColumns(
        {
            field.name: coalesce(named(field.name), lit(0).cast(field.dataType))
            for field in df.schema
            if isinstance(field.dataType, (NumericType, StringType))
        }
    )


def collapse_whitespace(df: DataFrame) -> DataFrame:
    """Trim every string column and collapse consecutive whitespace into a single space."""
    return df.withColumns(
        {column: squeeze(named(column)) for column in _text_columns(df)}
    )


def strip_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing whitespace from ``columns``, skipping missing and non-string columns."""
    string_cols = _text_columns(df)
    return df.withColumns(
        {column: strip(named(column)) for column in columns if column in string_cols}
    )


def clean_cells(df: DataFrame) -> DataFrame:
    """Apply the standard ingestion cleanup. Nulls are filled first, so whitespace-only strings end up empty."""
    return collapse_whitespace(fill_nulls(df))


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
