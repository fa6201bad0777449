"""Market composition reports based on the ship register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    median,
    when,
    zeroifnull,
)

from fleetroll.domain.enrolment import listed_vessels
from fleetroll.functions.dates import to_month_index, build_year, is_year_month
from fleetroll.functions.predicates import is_japan_built
from fleetroll.operators.aggregates import group_count
from fleetroll.operators.joins import join_on, left_join
from fleetroll.workspace import materialize

REPORT_MONTH = 202512
OLD_AGE_MONTHS = 240


def market_penetration(
    register: DataFrame, fleet: DataFrame, areas: DataFrame, ship_types: DataFrame
) -> DataFrame:
    """Count enrolled, offered and unlisted vessels per sales area and ship type."""
    enriched = left_join(
        left_join(register, areas, ["manager_country"]), ship_types, ["type_detail"]
    )
    vessels = left_join(
        enriched.select("area", "ship_type", "imo_no").distinct(),
        listed_vessels(fleet),
        ["imo_no"],
    )
    return vessels.groupBy("area", "ship_type").agg(
        count("*").alias("vessels"),
        count_if("enrolled").alias("enrolled"),
        count_if(~col("enrolled")).alias("offered"),
        count_if(isnull("enrolled")).alias("untouched"),
        (count_if("enrolled") / count("*")).alias("enrolled_share"),
    )


def class_share_by_build_year(register: DataFrame) -> DataFrame:
    """Compute each class society's share per build year and the prior year, for Japan-built and other vessels."""
    keys = ["build_year", "japan_built"]
    enriched = register.withColumns(
        {"build_year": build_year(col("dob")), "japan_built": is_japan_built()}
    )
    grouped = enriched.dropna(subset=["build_year", "class1"]).groupBy(*keys, "class1")
    counts = materialize(grouped.agg(count_distinct("imo_no").alias("vessels")))
    totals = counts.groupBy(*keys).agg(F.sum("vessels").alias("all_vessels"))

    def lag_one_year(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("build_year", col("build_year") + 1).withColumnRenamed(
            column, f"{column}_before"
        )

    with_totals = left_join(
        join_on(counts, totals, keys), lag_one_year(totals, "all_vessels"), keys
    )
    return left_join(
        with_totals, lag_one_year(counts, "vessels"), [*keys, "class1"]
    ).select(
        *counts.columns,
        (col("vessels") / col("all_vessels")).alias("class_share"),
        (zeroifnull("vessels_before") / col("all_vessels_before")).alias(
            "previous_share"
        ),
    )


def fleet_age_profile(register: DataFrame, as_of: int = REPORT_MONTH) -> DataFrame:
    """Compute vessel age statistics per manager, in months as of the ``yyyyMM`` month ``as_of``."""
    built_vessels = register.where(
        isnotnull("manager_name") & is_year_month(col("dob")) & (col("dob") <= as_of)
    )
    vessels = built_vessels.groupBy("manager_name", "imo_no").agg(
        (to_month_index(lit(as_of)) - to_month_index(F.min("dob"))).alias("age"),
        F.max("gt").alias("gt"),
    )
    weight = when(col("gt") > 0, col("gt").cast("double"))
    return vessels.groupBy("manager_name").agg(
        count("*").alias("vessels"),
        count_if(col("age") >= OLD_AGE_MONTHS).alias("old_vessels"),
        avg("age").alias("mean_age"),
        # The median buffers one count per distinct age, so memory is bounded by the number of build months.
        median("age").alias("median_age"),
        (F.sum(weight * col("age")) / F.sum(weight)).alias("weighted_age"),
    )


def heavy_managers(register: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Return managers with at least ``min_per_mille`` per 1,000 rows with a manager. Counts exactly in one shuffle."""
    counts = group_count(register, ["manager_name"], "estimated_rows")
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.where(
        col("estimated_rows") * 1000 >= col("total_rows") * min_per_mille
    )
