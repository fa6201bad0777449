"""Rename, validate and select columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from fleetroll.functions.names import normalize_name, quoted


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        super().__init__(f"{source} lacks the required columns: {', '.join(missing)}")


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The input"
) -> None:
    """Check that all ``columns`` exist, raising :class:`MissingColumnsError` with every missing name."""
    existing_cols = set(df.columns)
    missing = [column for column in columns if column not in existing_cols]
    if missing:
        raise MissingColumnsError(source, missing)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that all ``columns`` exist and select them in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def rename_if_present(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns that exactly match a key of ``column_mapping``, ignoring unmatched entries."""
    return _rename_columns(
        df, [column_mapping.get(column, column) for column in df.columns]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lowercase all column names, replacing spaces with underscores."""
    return _rename_columns(df, [normalize_name(column) for column in df.columns])


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated once per row.

    Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def _rename_columns(df: DataFrame, new_names: list[str]) -> DataFrame:
    duplicates = [name for name, count in Counter(new_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return df.toDF(*new_names)
