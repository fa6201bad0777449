"""Pricing reports: quotes for unlisted ships and comparison of manual quotes with the tariff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetroll.domain.enrolment import (
    deduplicate_ship_types,
    get_distinct_vessels,
    with_enrol_fee,
)
from fleetroll.functions.numbers import total
from fleetroll.functions.text import normalize_label
from fleetroll.operators.groups import assign_sister_roles
from fleetroll.operators.joins import (
    anti_join,
    fallback_lookup,
    left_join,
    with_membership_flag,
)


def register_quotes(
    register: DataFrame,
    fleet: DataFrame,
    models: DataFrame,
    ship_types: DataFrame,
    tariff: DataFrame,
) -> DataFrame:
    """Return the fee and pricing rule for each register row whose vessel is not on the fleet list."""
    unlisted = anti_join(register, get_distinct_vessels(fleet), ["imo_no"])
    flagged = with_membership_flag(
        unlisted, get_distinct_vessels(models), ["imo_no"], "transfer"
    )
    with_roles = assign_sister_roles(flagged, "glimo", "dob", population=register)
    ships = left_join(with_roles, deduplicate_ship_types(ship_types), ["type_detail"])
    enrol_type = when(col("transfer") == "Y", "transfer").otherwise(col("sister_role"))
    quotes = with_enrol_fee(
        ships.withColumn("enrol_type", enrol_type), tariff, source="priced_by"
    )
    return quotes.select(
        "imo_no", "manager_name", "ship_type", "enrol_type", "enrol_fee", "priced_by"
    )


def tariff_repricing(detail: DataFrame, tariff: DataFrame) -> DataFrame:
    """Compare quoted fees with the tariff per area and ship type, using exact and case-insensitive lookups."""
    normalized_tariff = tariff.groupBy(
        normalize_label("fee_label").alias("fee_label")
    ).agg(F.max("fee"))
    normalized_keys = {
        "folded_status": normalize_label("status"),
        "folded_type": normalize_label("ship_type"),
    }
    priced = fallback_lookup(
        detail, tariff, ["status", "ship_type"], "exact", "exact_by"
    )
    priced = fallback_lookup(
        priced.withColumns(normalized_keys),
        normalized_tariff,
        list(normalized_keys),
        "folded",
        "folded_by",
    )
    return priced.groupBy("area", "ship_type").agg(
        count("*").alias("ship_rows"),
        total(col("enrol_fee")).alias("quoted_fee"),
        F.sum("exact").alias("tariff_fee"),
        count_if(col("exact_by") == "default").alias("unpriced_rows"),
        F.sum("folded").alias("folded_fee"),
        count_if(col("folded_by") == "default").alias("folded_unpriced_rows"),
        count_if(col("enrol_fee") < col("exact")).alias("below_tariff_rows"),
    )
