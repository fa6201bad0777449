"""Data quality checks for the fees in the office vessel detail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from fleetroll.config import MANAGER_KEY
from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.numbers import total
from fleetroll.functions.predicates import is_enrolled, is_own_class
from fleetroll.operators.aggregates import count_occurrences, drop_null_keys
from fleetroll.operators.joins import join_on
from fleetroll.operators.ordered import exact_order_statistics
from fleetroll.workspace import materialize


def duplicate_fee_inflation(detail: DataFrame) -> DataFrame:
    """Measure fee inflation for each manager key with duplicate rows, where m copies are counted m^2 times."""
    own_class_enrolled = drop_null_keys(detail, MANAGER_KEY).where(
        is_own_class() & is_enrolled()
    )
    copies, fee = col("copies"), col("enrol_fee")
    return (
        count_occurrences(own_class_enrolled)
        .groupBy(*MANAGER_KEY)
        .agg(
            count("*").alias("distinct_rows"),
            total(copies).alias("ship_rows"),
            total(copies * copies).alias("joined_rows"),
            total(fee).alias("fee_once"),
            total(fee * copies).alias("fee_plain"),
            total(fee * copies * copies).alias("fee_reported"),
        )
        .where(col("ship_rows") > col("distinct_rows"))
    )


def fee_outliers(detail: DataFrame) -> DataFrame:
    """Return quoted fees more than 1.5 interquartile ranges (IQR) outside their ship type's exact quartiles."""
    quotes = detail.where(isnotnull("ship_type") & (col("enrol_fee") > 0))
    quartile_ranks = {
        "lower_quartile": lambda n: n / 4,
        "upper_quartile": lambda n: n * 3 / 4,
    }
    quartiles = materialize(
        exact_order_statistics(quotes, ["ship_type"], "enrol_fee", quartile_ranks)
    )
    # Cast to decimal and double both sides so the 1.5 * IQR comparison is exact for any fee.
    fee, q1, q3 = (
        col(name).cast("decimal(20,0)") for name in ("enrol_fee", *quartile_ranks)
    )
    threshold = (q3 - q1) * 3
    direction = first_matching_label(
        {"high": (fee - q3) * 2 > threshold, "low": (q1 - fee) * 2 > threshold}
    )
    flagged = join_on(quotes, quartiles, ["ship_type"]).withColumn(
        "direction", direction
    )
    outliers = flagged.dropna(subset="direction")
    return outliers.select(
        "imo_no", "manager_name", "ship_type", "enrol_fee", *quartile_ranks, "direction"
    )
