"""Aggregation and deduplication. Partial aggregation before the shuffle makes these operators robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from fleetroll.functions.names import named, quoted
from fleetroll.functions.numbers import total

_COPIES_PER_CHUNK = 10_000


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, as reports exclude them."""
    return df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def group_count(
    df: DataFrame, keys: Sequence[str], output_col: str, where: Column | None = None
) -> DataFrame:
    """Count the rows matching ``where`` for each non-null key."""
    count_expr = count("*") if where is None else count_if(where)
    return _group_by_non_null_keys(df, keys).agg(count_expr.alias(output_col))


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Sum ``column`` over the rows matching ``where`` for each non-null key; 0 if there are no values."""
    return _group_by_non_null_keys(df, keys).agg(
        total(named(column), where).alias(output_col)
    )


def group_mean(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Average the non-null values of ``column`` for each non-null key; null if there are none."""
    return _group_by_non_null_keys(df, keys).agg(avg(named(column)).alias(output_col))


def distinct_rows(df: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all columns except those in ``arrival``, keeping the earliest row by ``arrival``."""
    if not arrival:
        return df.distinct()
    return first_per_key(
        df, [column for column in df.columns if column not in arrival], arrival
    )


def distinct_keys(
    df: DataFrame, column: str, where: Column | None = None, drop_null: bool = False
) -> DataFrame:
    """Return the distinct values of ``column`` among the rows matching ``where``."""
    values_df = (df if where is None else df.where(where)).select(named(column))
    return (drop_null_keys(values_df, [column]) if drop_null else values_df).distinct()


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return (
        count_occurrences(df.select(*map(quoted, keys)))
        .where(col("copies") > 1)
        .drop("copies")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by`` with nulls first."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by`` with nulls first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def count_occurrences(df: DataFrame, output_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(output_col))


def repeat_rows(
    df: DataFrame, count_col: str = "copies", largest: int | None = None
) -> DataFrame:
    """Invert :func:`count_occurrences`. Large counts are split into chunks and rebalanced before exploding.

    If the maximum count is known, pass it as ``largest`` to skip the shuffle when every count fits in one chunk.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks_df = df.withColumn("_start", explode(chunk_starts))
    if largest is None or largest > _COPIES_PER_CHUNK:
        chunks_df = chunks_df.hint("rebalance")
    chunk_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    exploded_df = chunks_df.withColumn(
        "_copy", explode(array_repeat(lit(True), chunk_size))
    )
    return exploded_df.drop(count_col, "_start", "_copy")


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return drop_null_keys(df, keys).groupBy(*map(quoted, keys))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [quoted(column) for column in df.columns if column not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*map(quoted, order_by))).alias(
        "_picked"
    )
    select_exprs = [
        quoted(column) if column in keys else f"_picked.{quoted(column)}"
        for column in df.columns
    ]
    return df.groupBy(*map(quoted, keys)).agg(selected_row).selectExpr(*select_exprs)
