"""Find comparable vessels by size similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from fleetroll.domain.enrolment import get_distinct_vessels
from fleetroll.functions.numbers import positive_or_null
from fleetroll.operators.aggregates import first_per_key
from fleetroll.operators.joins import with_membership_flag
from fleetroll.operators.neighbours import find_nearest_neighbours

SIZE_COLUMNS = ("lbp", "gt", "dwt")

# Relative bucket width used to sort vessels by size in the nearest-neighbour search.
_SIZE_RESOLUTION = 0.0002


def comparable_vessels(
    ship_register: DataFrame, models_df: DataFrame, num_neighbours: int = 3
) -> DataFrame:
    """For each vessel without a computer model, find the nearest modelled vessels of the same detailed type.

    Uses Euclidean distance over log-transformed length, gross tonnage and deadweight.
    """
    size_exprs = [
        positive_or_null(col(column)).alias(column) for column in SIZE_COLUMNS
    ]
    valid_sizes_df = ship_register.select("imo_no", "type_detail", *size_exprs).dropna()
    vessels_df = first_per_key(
        valid_sizes_df, ["imo_no"], ["type_detail", *SIZE_COLUMNS]
    )
    points_df = with_membership_flag(
        vessels_df, get_distinct_vessels(models_df), ["imo_no"], "modelled"
    ).select(
        "type_detail",
        col("imo_no").alias("id"),
        *(log(column).alias(axis) for column, axis in zip(SIZE_COLUMNS, "xyz")),
        (col("modelled") == "Y").alias("is_candidate"),
    )
    neighbours_df = find_nearest_neighbours(
        points_df, ["type_detail"], num_neighbours, _SIZE_RESOLUTION
    )
    return neighbours_df.withColumnsRenamed(
        {"id": "imo_no", "neighbour_id": "comparable_imo_no"}
    )
