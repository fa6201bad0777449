"""Coverage checks for the manually maintained lookup tables and the tariff, with affected vessel counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    replace,
    when,
)

from fleetroll.domain.enrolment import get_distinct_vessels
from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.text import normalize_label
from fleetroll.operators.aggregates import distinct_keys
from fleetroll.operators.joins import (
    anti_join,
    attach_measure,
    join_on,
    left_join,
    with_membership_flag,
)


def unmapped_values(
    register: DataFrame, areas: DataFrame, ship_types: DataFrame
) -> DataFrame:
    """Return register countries and detailed types missing from their lookup table, with a suggested key."""
    lookup_keys = areas.selectExpr(
        "'country_areas' AS lookup_name", "manager_country AS value"
    ).union(ship_types.selectExpr("'ship_types'", "type_detail"))
    register_values = register.selectExpr(
        "imo_no",
        "stack(2, 'country_areas', manager_country, 'ship_types', type_detail) AS (lookup_name, value)",
    )
    unmapped = (
        anti_join(register_values, lookup_keys, lookup_keys.columns)
        .groupBy(*lookup_keys.columns)
        .agg(
            count("*").alias("register_rows"), count_distinct("imo_no").alias("vessels")
        )
    )
    suggestions = lookup_keys.groupBy("lookup_name", _normalize_spelling()).agg(
        F.min("value").alias("suggested_key")
    )
    with_suggestions = left_join(
        unmapped.select("*", _normalize_spelling()),
        suggestions,
        ["lookup_name", "spelling"],
    )
    return with_suggestions.drop("spelling").withColumnRenamed(
        "value", "unmapped_value"
    )


def tariff_gaps(
    register: DataFrame, fleet: DataFrame, ship_types: DataFrame, tariff: DataFrame
) -> DataFrame:
    """Check each ship type for a missing or misspelt tariff entry, or conflicting fees across spelling variants."""
    with_types = join_on(
        register, ship_types.dropna(subset="ship_type"), ["type_detail"]
    )
    vessels = with_membership_flag(
        with_types.select("ship_type", "imo_no").distinct(),
        get_distinct_vessels(fleet),
        ["imo_no"],
        "listed",
    )
    counts = vessels.groupBy("ship_type").agg(
        count("*").alias("vessels"),
        count_if(col("listed") == "Y").alias("listed_vessels"),
    )

    types = distinct_keys(ship_types, "ship_type", drop_null=True).withColumn(
        "folded", normalize_label("ship_type")
    )
    is_exact_match = col("fee_label") == col("ship_type")
    variant_fee = when(~is_exact_match, col("fee"))
    prices = (
        left_join(
            types, tariff.withColumn("folded", normalize_label("fee_label")), ["folded"]
        )
        .groupBy("ship_type")
        .agg(
            F.max(when(is_exact_match, col("fee"))).alias("fee"),
            F.max(variant_fee).alias("twin_fee"),
            F.min(variant_fee).alias("lowest_twin_fee"),
        )
    )
    findings = {
        "missing": isnull("fee") & isnull("twin_fee"),
        "misspelt": isnull("fee"),
        "conflict": (col("twin_fee") != col("fee"))
        | (col("lowest_twin_fee") != col("fee")),
    }
    return attach_measure(prices, counts, ["ship_type"], default=0).select(
        "ship_type",
        "vessels",
        "listed_vessels",
        "fee",
        "twin_fee",
        first_matching_label(findings, "ok").alias("finding"),
    )


def _normalize_spelling() -> Column:
    return replace(lower("value"), lit(" "), lit("")).alias("spelling")
