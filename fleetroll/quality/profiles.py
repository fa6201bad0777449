"""Comparison of the manager summary under the classic and corrected profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from fleetroll.config import CLASSIC, CORRECTED, MANAGER_KEY
from fleetroll.operators.joins import join_on
from fleetroll.plans.manager_summary import manager_summary


def profile_differences(detail: DataFrame) -> DataFrame:
    """Return one row per manager key and metric that differs between the profiles, with both values as strings."""
    classic = manager_summary(detail, CLASSIC)
    corrected = manager_summary(detail, CORRECTED)
    metrics = [column for column in classic.columns if column not in MANAGER_KEY]
    metric_values = array(*(col(metric).cast("string") for metric in metrics))
    joined = join_on(
        classic.select(
            *MANAGER_KEY, lit(metrics).alias("figure"), metric_values.alias("classic")
        ),
        corrected.select(*MANAGER_KEY, metric_values.alias("corrected")),
        MANAGER_KEY,
    )
    unpivoted = joined.select(
        *MANAGER_KEY, inline(arrays_zip("figure", "classic", "corrected"))
    )
    return unpivoted.where(~col("classic").eqNullSafe(col("corrected")))
