"""Client and prospect metrics, updated incrementally from a stream of office detail rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fleetroll.config import MANAGER_KEY
from fleetroll.functions.labels import cohort
from fleetroll.functions.numbers import total, zero_int
from fleetroll.functions.predicates import (
    is_enrolled,
    is_japan_built,
    is_offer,
    is_own_class,
)
from fleetroll.operators.aggregates import drop_null_keys
from fleetroll.operators.joins import semi_join
from fleetroll.sources.tables import UpsertTable
from fleetroll.streaming.runtime import consume_batches


def track_opportunities(
    office_detail: DataFrame, target: str, every: str | None = None
) -> UpsertTable:
    """Maintain an opportunity report with one row per manager, country and area.

    The streaming state holds running totals per report row. A single input row can change its manager's
    cohort, so each batch rewrites all report rows for the affected managers.
    """
    spark = office_detail.sparkSession
    totals_table, report_table = (
        UpsertTable(spark, f"{target}/{name}", MANAGER_KEY)
        for name in ("totals", "report")
    )
    is_own_class_offer = is_own_class() & is_offer()
    running_totals_df = (
        office_detail.dropna(subset="manager_name")
        .groupBy(*MANAGER_KEY)
        .agg(
            count_if(is_enrolled()).alias("csi"),
            count_if(is_offer()).alias("cse"),
            count_if(is_own_class()).alias("own_rows"),
            count_if(is_own_class_offer).alias("own_offer_rows"),
            total(col("enrol_fee"), is_own_class_offer).alias("own_offer_fees"),
            count_if(is_japan_built()).alias("japan_rows"),
        )
    )

    def update_report(batch_df: DataFrame, load_id: str) -> None:
        totals_table.upsert(batch_df, load_id)
        report_table.upsert(
            _build_report_rows(
                semi_join(totals_table.read(), batch_df, ["manager_name"])
            ),
            load_id,
        )

    consume_batches(running_totals_df, target, update_report, every)
    return report_table


def _build_report_rows(totals_df: DataFrame) -> DataFrame:
    def get_cohort_metric(cohort_name: str, metric_col: str) -> Column:
        return zero_int(when(col("cohort") == cohort_name, col(metric_col)))

    manager_window = Window.partitionBy("manager_name")
    with_cohort_df = totals_df.withColumn(
        "cohort",
        cohort(
            F.sum("csi").over(manager_window), F.sum("own_rows").over(manager_window)
        ),
    )
    return drop_null_keys(with_cohort_df, MANAGER_KEY).select(
        *MANAGER_KEY,
        "cohort",
        "csi",
        "cse",
        get_cohort_metric("client", "own_offer_rows").alias("no_lr_ship"),
        get_cohort_metric("client", "own_offer_fees").alias("enrol_lr_ship"),
        get_cohort_metric("prospect", "japan_rows").alias("jcob_lr_client"),
    )
