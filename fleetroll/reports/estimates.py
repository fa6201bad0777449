"""Approximate market metrics computed with sketches, which use bounded memory regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fleetroll.functions.numbers import total
from fleetroll.sources.tables import overwrite_table

# 2^14 buckets give a standard error below 1% and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14
_SKETCHED_COLUMNS = {
    "vessels": "imo_no",
    "managers": "manager_name",
    "sister_groups": "glimo",
}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_TONNAGE_PERCENTILES = (10, 50, 90, 99)


def market_size(ship_register: DataFrame, target: str) -> DataFrame:
    """Write per-country sketches to ``target`` and estimate distinct ships, managers and sister groups from them."""
    return estimate_market(overwrite_table(country_sketches(ship_register), target))


def country_sketches(register: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of each sketched column per manager country."""

    def build_sketch(column: str) -> Column:
        # Hash values first so empty strings are counted; hll_sketch_agg would otherwise skip them.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    sketches = (
        build_sketch(column).alias(name) for name, column in _SKETCHED_COLUMNS.items()
    )
    return register.groupBy("manager_country").agg(
        count("*").alias("register_rows"), *sketches
    )


def estimate_market(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country and overall from any union of :func:`country_sketches` outputs."""
    estimates = [
        total(col("register_rows")).alias("register_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCHED_COLUMNS
        ),
    ]
    by_country = (
        sketches.groupBy("manager_country")
        .agg(*estimates)
        .select(lit(False).alias("is_total"), "*")
    )
    overall = sketches.agg(*estimates).withColumn("is_total", lit(True))
    return by_country.unionByName(overall, allowMissingColumns=True)


def tonnage_quantiles(register: DataFrame) -> DataFrame:
    """Compute approximate gross tonnage percentiles per detailed type, as a basis for size bands."""
    probabilities = [percentile / 100 for percentile in _TONNAGE_PERCENTILES]
    estimates = percentile_approx("gt", probabilities, _PERCENTILE_ACCURACY)
    return (
        register.where(col("gt") > 0)
        .groupBy("type_detail")
        .agg(
            count("*").alias("ship_rows"),
            F.min("gt").alias("min_gt"),
            F.max("gt").alias("max_gt"),
            *(
                estimates[index].alias(f"gt_p{percentile}")
                for index, percentile in enumerate(_TONNAGE_PERCENTILES)
            ),
        )
    )
