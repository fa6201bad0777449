"""Deduplication that merges an entity's records by taking the mode of each column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from fleetroll.operators.aggregates import count_occurrences, find_duplicate_keys
from fleetroll.operators.joins import join_on
from fleetroll.operators.sieve import sieve
from fleetroll.workspace import materialize

_MAX_COLLECTED_ROWS = 16


def commonest_values(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per key, including null, with each other column's non-null mode. Ties go to the smallest value.

    Most rows have a unique key and pass through without a shuffle. Small groups are collected into arrays to
    compute the mode. Only hot keys use :class:`VoteCounts`, which can shuffle one row per cell.
    """
    columns = [column for column in rows.columns if column != key]
    duplicate_keys = materialize(
        count_occurrences(rows.select(key)).where(col("copies") > 1)
    )
    hot_keys = materialize(
        duplicate_keys.where(col("copies") > _MAX_COLLECTED_ROWS).select(key)
    )
    unique_rows, possible_duplicates = sieve(rows, duplicate_keys, key)
    small_group_modes = _resolve_small_groups(
        join_on(possible_duplicates, hot_keys, [key], "left_anti"), key, columns
    )
    votes = VoteCounts(
        join_on(possible_duplicates, hot_keys, [key], "left_semi"), key, columns
    )
    return unique_rows.unionByName(small_group_modes).unionByName(
        votes.counted.groupBy(key).agg(*map(votes.winner, columns))
    )


def _resolve_small_groups(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's mode for groups small enough to collect into arrays."""
    dtypes = dict(rows.dtypes)

    def aggregate_mode(column: str) -> Column:
        value = _array_mode(collect_list(column))
        if dtypes[column] in ("float", "double"):
            # Add zero to normalize -0.0 to 0.0, consistent with VoteCounts.
            value = when(count("*") > 1, value + lit(0).cast(dtypes[column])).otherwise(
                value
            )
        return value.alias(column)

    # Repartition first, since partial aggregation with collect_list does not reduce shuffle size.
    return rows.repartition(key).groupBy(key).agg(*map(aggregate_mode, columns))


def _array_mode(values: Column) -> Column:
    """Return the mode of a short array without nulls, or null if it is empty. Ties go to the smallest value."""

    def sort_key(value: Column) -> Column:
        return struct(
            size(array_remove(values, value)).alias("against"), value.alias("value")
        )

    return array_min(transform(values, sort_key))["value"]


def split_by_key_uniqueness(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique key (the common case, needing no merge) and those with a duplicate key."""
    duplicate_keys = find_duplicate_keys(rows, [key])
    return join_on(rows, duplicate_keys, [key], "left_anti"), join_on(
        rows, duplicate_keys, [key], "left_semi"
    )


class VoteCounts:
    """Value frequencies, partially aggregated before the shuffle.

    ``counted`` holds the number of occurrences (``votes``) for each key, column name (``ballot``) and value.
    """

    def __init__(self, rows: DataFrame, key: str, columns: Sequence[str]):
        dtypes = dict(rows.dtypes)
        distinct_types = sorted({dtypes[column] for column in columns})
        self._slots = {
            column: f"value_{distinct_types.index(dtypes[column])}"
            for column in columns
        }
        null_slots = {
            f"value_{index}": lit(None).cast(dtype)
            for index, dtype in enumerate(distinct_types)
        }
        field_maps = (
            {"ballot": lit(column), **null_slots, self._slots[column]: col(column)}
            for column in columns
        )
        structs = (
            struct(*(value.alias(name) for name, value in fields.items()))
            for fields in field_maps
        )
        self.counted = count_occurrences(
            rows.select(key, inline(array(*structs))), "votes"
        )

    def value(self, column: str) -> Column:
        """Return the value of a ``counted`` row if it belongs to ``column``, otherwise null."""
        return when(col("ballot") == column, col(self._slots[column]))

    def winner(self, column: str) -> Column:
        """Return an aggregate expression for the column's non-null mode. Ties go to the smallest value."""
        sort_key = struct(
            (-col("votes")).alias("rank"), self.value(column).alias("value")
        )
        return F.min(when(self.value(column).isNotNull(), sort_key))["value"].alias(
            column
        )
