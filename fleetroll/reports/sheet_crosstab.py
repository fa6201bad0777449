"""Market sheet crosstab: counts per region and domicile, dynamically pivoted by ship type and class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, map_values, posexplode, when

from fleetroll.domain.sheet import CROSSTAB_DIMENSIONS
from fleetroll.functions.names import named, make_names_unique
from fleetroll.functions.numbers import array_sum
from fleetroll.operators.cleaning import strip_columns
from fleetroll.operators.crosstab import (
    CountColumn,
    build_count_columns,
    count_of,
    sparse_crosstab,
)
from fleetroll.sources.tables import overwrite_table
from fleetroll.workspace import materialize

GROUP_KEY = ("lr_region", "tech_manager_domicile")

_FIXED_COLUMNS = (*GROUP_KEY, "ship_total", "class_total")


def write_crosstab(sheet_rows: DataFrame, target: str) -> DataFrame:
    """Write the wide crosstab to ``target`` and return it unpivoted, with one row per cell."""
    counts = materialize(
        sparse_crosstab(
            strip_columns(sheet_rows, CROSSTAB_DIMENSIONS.values()),
            GROUP_KEY,
            CROSSTAB_DIMENSIONS,
        )
    )
    pivot_columns = build_count_columns(counts, CROSSTAB_DIMENSIONS)
    totals = (array_sum(map_values(dimension)) for dimension in CROSSTAB_DIMENSIONS)
    wide_df = counts.select(*GROUP_KEY, *totals, *map(count_of, pivot_columns))
    column_names = make_names_unique(
        [*_FIXED_COLUMNS, *(column.heading for column in pivot_columns)]
    )
    return _cells(overwrite_table(wide_df.toDF(*column_names), target), pivot_columns)


def _cells(wide_df: DataFrame, pivot_columns: list[CountColumn]) -> DataFrame:
    counts = array(*map(named, wide_df.columns[len(_FIXED_COLUMNS) :])).cast(
        "array<bigint>"
    )
    headings = lit([column.heading for column in pivot_columns]).cast("array<string>")
    is_ship_type = col("place") < sum(column.side == "ship" for column in pivot_columns)
    return wide_df.select(
        *_FIXED_COLUMNS, posexplode(counts).alias("place", "ship_rows")
    ).select(
        *GROUP_KEY,
        (col("place") + 1).alias("column_no"),
        when(is_ship_type, "ship").otherwise("class").alias("side"),
        get(headings, "place").alias("column_name"),
        "ship_rows",
        when(is_ship_type, col("ship_total"))
        .otherwise(col("class_total"))
        .alias("side_total"),
    )
