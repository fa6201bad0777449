"""Operators that add group-level attributes to each row.

Group statistics are aggregated and joined back, because a window would put a whole group in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fleetroll.operators.aggregates import group_count, drop_null_keys
from fleetroll.operators.joins import left_join

LEAD = "Lead"
SISTER = "Sister"


def group_size(
    df: DataFrame, group_col: str, output_col: str = "group_size"
) -> DataFrame:
    """Add the row count of each row's group, or null if the group key is null."""
    return left_join(df, group_count(df, [group_col], output_col), [group_col])


def assign_sister_roles(
    df: DataFrame, group_col: str, order_col: str, population: DataFrame | None = None
) -> DataFrame:
    """Add ``group_size`` and ``sister_role``, both null if the group key is null.

    The only row of a group is the lead. In a group of two, the earliest by ``order_col`` is the lead. In larger
    groups, only the latest is a sister. Ties get the same role, and a null ``order_col`` is neither earliest
    nor latest. Pass ``population`` to compute group statistics over the full dataset when ``df`` is a subset.
    """
    members = drop_null_keys(df if population is None else population, [group_col])
    group_stats = members.groupBy(group_col).agg(
        count("*").alias("group_size"),
        F.min(order_col).alias("_earliest"),
        F.max(order_col).alias("_latest"),
    )
    size = col("group_size")
    order_value = col(order_col)
    is_second_in_pair = (size == 2) & (
        order_value.isNull() | (order_value > col("_earliest"))
    )
    is_last_in_series = (size > 2) & (order_value == col("_latest"))
    role = when(is_second_in_pair | is_last_in_series, SISTER).when(
        size.isNotNull(), LEAD
    )
    return (
        left_join(df, group_stats, [group_col])
        .withColumn("sister_role", role)
        .drop("_earliest", "_latest")
    )
