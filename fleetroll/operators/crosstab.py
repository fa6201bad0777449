"""Build crosstabs by pivoting column values into count columns."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fleetroll.functions.names import named, quoted, make_names_unique
from fleetroll.functions.numbers import total
from fleetroll.functions.predicates import equals
from fleetroll.operators.aggregates import drop_null_keys
from fleetroll.workspace import materialize

PIVOT_MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"


class CountColumn(NamedTuple):
    """A crosstab column: its pivot dimension (``side``), pivot value (``label``) and output name (``heading``)."""

    side: str
    label: str
    heading: str


def check_pivot_width(spark: SparkSession, num_columns: int) -> None:
    """Raise ``ValueError`` if ``num_columns`` exceeds ``spark.sql.pivotMaxValues``."""
    max_columns = int(spark.conf.get(PIVOT_MAX_VALUES_SETTING))
    if num_columns > max_columns:
        raise ValueError(
            f"The output would have over {max_columns} columns. If so intended, raise {PIVOT_MAX_VALUES_SETTING}."
        )


def collect_pivot_values(values_df: DataFrame) -> list[tuple]:
    """Collect the sorted, distinct pivot values, raising ``ValueError`` if there are too many."""
    spark = values_df.sparkSession
    rows = (
        values_df.distinct()
        .orderBy(*values_df.columns)
        .take(int(spark.conf.get(PIVOT_MAX_VALUES_SETTING)) + 1)
    )
    check_pivot_width(spark, len(rows))
    return [tuple(row) for row in rows]


def count_by_value(
    column: str, values_by_alias: Mapping[str, str], weight: Column
) -> list[Column]:
    """Build one aggregate per alias, summing ``weight`` over the rows where ``column`` equals its value."""
    return [
        total(weight, equals(column, value)).alias(alias)
        for alias, value in values_by_alias.items()
    ]


def crosstab_fixed(
    df: DataFrame, keys: Sequence[str], column: str, values_by_alias: Mapping[str, str]
) -> DataFrame:
    """Count the listed values for each non-null key. A key with only unlisted values gets a row of zeros."""
    grouped = drop_null_keys(df, [*keys, column]).groupBy(*map(quoted, keys))
    return grouped.agg(*count_by_value(column, values_by_alias, lit(1)))


def crosstab_dynamic(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count every non-null value of ``column`` for each non-null key, with count columns in code point order."""
    dimensions = {"counts": column}
    sparse_df = materialize(sparse_crosstab(df, keys, dimensions))
    count_columns = build_count_columns(sparse_df, dimensions)
    pivoted_df = sparse_df.select(*map(quoted, keys), *map(count_of, count_columns))
    return pivoted_df.toDF(
        *make_names_unique([*keys, *(column.heading for column in count_columns)])
    )


def outer_join_crosstabs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Full outer join two crosstabs and zero-fill the counts. Only overlapping non-key columns get a suffix."""
    overlapping_cols = set(left_df.columns) & set(right_df.columns) - set(keys)
    left_df, right_df = (
        df.toDF(
            *make_names_unique(
                name + suffix if name in overlapping_cols else name
                for name in df.columns
            )
        )
        for df, suffix in zip((left_df, right_df), suffixes)
    )
    joined_df = left_df.join(right_df, list(keys), "full")
    names = make_names_unique(joined_df.columns)
    return joined_df.toDF(*names).withColumns(
        {name: zeroifnull(named(name)) for name in names[len(keys) :]}
    )


def build_count_columns(
    sparse_df: DataFrame, dimensions: Collection[str]
) -> list[CountColumn]:
    """Build the count column definitions for the output of :func:`sparse_crosstab`.

    Columns are ordered by dimension, then by label in code point order. A label that appears in several
    dimensions is named ``<label>_<dimension>``.
    """
    labels_df = sparse_df.select(
        posexplode(array(*map(map_keys, dimensions))).alias("side", "labels")
    )
    pivot_values = collect_pivot_values(labels_df.select("side", explode("labels")))
    label_counts = Counter(label for _, label in pivot_values)
    dim_names = list(dimensions)
    return [
        CountColumn(
            dim_names[dim_index],
            label,
            f"{label}_{dim_names[dim_index]}" if label_counts[label] > 1 else label,
        )
        for dim_index, label in pivot_values
    ]


def sparse_crosstab(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Mapping[str, str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Build a sparse crosstab with one row per non-null key that has a label in at least one pivot dimension.

    Each dimension becomes a map from label to row count in code point order, or null if the key has no
    labels in that dimension. Columns in ``sums`` are summed over all rows for the key.
    """
    quoted_keys = [quoted(key) for key in keys]
    counts_df = (
        _explode_labels(df, keys, dimensions)
        .groupBy(*quoted_keys, "_side", "_label")
        .agg(
            count("*").alias("_rows"), *(F.sum(column).alias(column) for column in sums)
        )
    )

    def build_count_map(dim_index: int) -> Column:
        is_dim_label = (col("_side") == dim_index) & col("_label").isNotNull()
        entries = collect_list(when(is_dim_label, struct("_label", "_rows")))
        return when(size(entries) > 0, map_from_entries(sort_array(entries)))

    sparse_df = counts_df.groupBy(*quoted_keys).agg(
        *(
            build_count_map(dim_index).alias(name)
            for dim_index, name in enumerate(dimensions)
        ),
        # Each input row appears once per dimension, so sum only the first to avoid double counting.
        *(total(col(column), col("_side") == 0).alias(column) for column in sums),
    )
    return sparse_df.dropna(how="all", subset=list(dimensions))


def count_of(column: CountColumn) -> Column:
    """Look up the count for ``column`` in a :func:`sparse_crosstab` row, defaulting to 0."""
    return zeroifnull(col(column.side)[column.label])


def _explode_labels(
    df: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str]
) -> DataFrame:
    labels = array(*(named(column).cast("string") for column in dimensions.values()))
    return drop_null_keys(df, keys).select(
        "*", posexplode(labels).alias("_side", "_label")
    )
