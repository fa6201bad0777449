"""Null-safe equi-joins, in which null keys match each other.

None of these joins forces a broadcast. Spark broadcasts a side only when its size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from fleetroll.functions.labels import first_matching_label, yes_no
from fleetroll.functions.names import named, quoted
from fleetroll.operators.aggregates import count_occurrences
from fleetroll.operators.columns import select_columns


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same name and type.

    If a non-key column exists on both sides, the left one is kept, even if it is null.

    The join condition starts with a hash of the keys. No upstream step is partitioned by that hash, so
    each side gets its own shuffle, the only plan shape in which adaptive query execution splits a skewed
    partition. A plain join back to an aggregate on the same key would leave a hot key in one task.

    Spark's size estimates ignore the rows added by ``explode``. If a side has been exploded, pass
    ``may_broadcast=False`` to prevent a broadcast based on the underestimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would lose the keys of rows that only the right side has."
        )
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"The join key {key} has a different type on each side.")
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    right_aliases = {
        quoted(key): f"_right_key_{index}" for index, key in enumerate(keys)
    }
    left_columns = {column.lower() for column in left.columns}
    right = right.selectExpr(
        *(f"{key} AS {alias}" for key, alias in right_aliases.items()),
        *(
            quoted(column)
            for column in right.columns
            if column.lower() not in left_columns
        ),
    )
    # A hash column adds eight bytes to every shuffled row. Only the left side needs one, as its keys stay in the output.
    hash_condition = f"_left_hash = xxhash64({', '.join(right_aliases.values())})"
    conditions = [
        hash_condition,
        *(f"{key} <=> {alias}" for key, alias in right_aliases.items()),
    ]
    left = left.selectExpr("*", f"{key_hash} AS _left_hash")
    joined = left.join(
        right if may_broadcast else right.hint("merge"),
        expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop("_left_hash", *right_aliases.values())


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``right``, with nulls for unmatched rows. Duplicate keys multiply rows."""
    return join_on(left, right, keys, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_on(left, select_columns(right, keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return join_on(left, select_columns(right, keys).distinct(), keys, "left_anti")


def inner_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join several tables that describe the same entity type. Duplicate keys multiply rows."""
    return reduce(lambda joined, table: join_on(joined, table, keys), tables)


def left_join_with_match_flag(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Apply :func:`left_join` and add a Y/N column indicating whether the row matched."""
    joined = left_join(left, right.withColumn("_matched", lit(True)), keys)
    return joined.withColumn(flag_col, yes_no(col("_matched"))).drop("_matched")


def with_membership_flag(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a Y/N column indicating whether the key exists in ``members``. Preserves the row count."""
    return left_join_with_match_flag(
        df, select_columns(members, keys).distinct(), keys, flag_col
    )


def attach_measure(
    report: DataFrame, measure: DataFrame, keys: Sequence[str], default: object = None
) -> DataFrame:
    """Left-join per-key measures to a report, filling missing values with ``default``."""
    measure_columns = [column for column in measure.columns if column not in keys]
    filled = {
        column: coalesce(named(column), lit(default)) for column in measure_columns
    }
    return left_join(report, measure, keys).withColumns(filled)


def expand_to_detail(
    report: DataFrame, detail: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Repeat each report row per matching detail row, adding its ``columns``. Unmatched report rows are kept."""
    matched = join_on(report, select_columns(detail, [*keys, *columns]), keys)
    # The large side is on the right, where Spark can split skewed partitions in an inner join but not in a left join.
    return matched.unionByName(
        anti_join(report, detail, keys), allowMissingColumns=True
    )


def natural_join(
    left: DataFrame, right: DataFrame, count_col: str = "copies"
) -> DataFrame:
    """Inner-join on all shared columns, returning each distinct row once with its count in ``count_col``.

    A row that occurs m times on both sides has a count of m^2. The pairs are counted without being generated.
    """
    shared_columns = [column for column in left.columns if column in right.columns]
    joined = join_on(
        count_occurrences(left, "_left_copies"),
        count_occurrences(right, "_right_copies"),
        shared_columns,
    )
    pair_count = col("_left_copies") * col("_right_copies")
    return joined.withColumn(count_col, pair_count).drop(
        "_left_copies", "_right_copies"
    )


def key_difference(keys_df: DataFrame, *excluded: DataFrame) -> DataFrame:
    """Return the distinct rows of ``keys_df`` that are not in any of the ``excluded`` DataFrames."""
    excluded_keys = reduce(DataFrame.unionByName, excluded, keys_df.where(lit(False)))
    return anti_join(keys_df.distinct(), excluded_keys, keys_df.columns)


def fallback_lookup(
    df: DataFrame,
    prices: DataFrame,
    lookup_cols: Sequence[str],
    output_col: str,
    source_col: str | None = None,
) -> DataFrame:
    """Look up each row's price using the first of ``lookup_cols`` that has a match, defaulting to 0.

    ``prices`` has two columns: a unique lookup key and its price. A price of 0 counts as a match.
    If given, ``source_col`` holds the name of the column that matched, or ``default`` if none did.
    """
    valid_prices = prices.where(named(prices.columns[0]).isNotNull())
    price_cols = {key: f"_price_{index}" for index, key in enumerate(lookup_cols)}
    for key, price_col in price_cols.items():
        df = left_join(df, valid_prices.toDF(key, price_col), [key])
    new_columns = {output_col: coalesce(*price_cols.values(), lit(0))}
    if source_col:
        new_columns[source_col] = first_matching_label(
            {key: col(price_col).isNotNull() for key, price_col in price_cols.items()},
            "default",
        )
    return df.withColumns(new_columns).drop(*price_cols.values())
