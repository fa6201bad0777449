"""Audits of the vessel detail joins: matched fleet list rows, dropped rows and fan-out."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, zeroifnull

from fleetroll.domain.enrolment import rename_to_imo_no
from fleetroll.functions.labels import first_matching_label, yes_no
from fleetroll.functions.numbers import total
from fleetroll.operators.aggregates import count_occurrences, last_per_key
from fleetroll.operators.joins import left_join, left_join_with_match_flag


def fleet_match_flags(
    fleet: DataFrame, models: DataFrame, register: DataFrame, cases: DataFrame
) -> DataFrame:
    """Flag whether each fleet list row is a transfer, is registered and has a case."""
    counts = _sum_counts_per_vessel(
        _row_indicators(register, "register_rows"), _row_indicators(cases, "case_rows")
    )
    latest_models = last_per_key(
        models.dropna(subset="lr_no"), ["lr_no"], ["modified_at", "model_ref"]
    )
    flagged = left_join_with_match_flag(
        _with_counts(fleet, counts), latest_models, ["lr_no"], "transfer"
    )
    return flagged.select(
        "lr_no",
        "ship_name",
        "status",
        "transfer",
        yes_no(col("register_rows") > 0).alias("registered"),
        yes_no(col("case_rows") > 0).alias("has_case"),
        "model_ref",
    )


def join_losses(
    fleet: DataFrame,
    register: DataFrame,
    cases: DataFrame,
    areas: DataFrame,
    ship_types: DataFrame,
) -> DataFrame:
    """Return the fleet list rows dropped by the vessel detail joins, each with the first applicable reason."""
    counts = _sum_counts_per_vessel(
        _register_row_counts(register, areas, ship_types),
        _row_indicators(cases, "case_rows"),
    )
    reasons = {
        "no_number": col("lr_no").isNull(),
        "not_registered": zeroifnull("register_rows") == 0,
        "no_case": col("case_rows") == 0,
        "country_unmapped": col("area_rows") == 0,
        "type_unmapped": col("typed_rows") == 0,
    }
    flagged = _with_counts(fleet, counts).withColumn(
        "reason", first_matching_label(reasons)
    )
    return flagged.dropna(subset="reason").select(
        "lr_no", "ship_name", "client_name", "status", "reason"
    )


def join_fanout(
    fleet: DataFrame,
    register: DataFrame,
    cases: DataFrame,
    areas: DataFrame,
    models: DataFrame,
    ship_types: DataFrame,
) -> DataFrame:
    """Return vessels with multiple detail rows and each source's fan-out factor, without building the detail."""
    counts = _sum_counts_per_vessel(
        _register_row_counts(register, areas, ship_types),
        _row_indicators(fleet, "fleet_rows"),
        _row_indicators(cases, "case_rows"),
        _row_indicators(models, "model_rows"),
    )
    fanout_expr = "fleet_rows * case_rows * typed_rows * area_rows * greatest(model_rows, 1) * greatest(role_rows, 1)"
    factor_columns = [
        "fleet_rows",
        "typed_rows",
        "case_rows",
        "area_rows",
        "model_rows",
        "role_rows",
    ]
    return counts.select(
        "imo_no", *factor_columns, expr(fanout_expr).alias("detail_rows")
    ).where("detail_rows > 1")


def _row_indicators(df: DataFrame, output_column: str) -> DataFrame:
    return rename_to_imo_no(df).select("imo_no", lit(1).alias(output_column))


def _register_row_counts(
    register: DataFrame, areas: DataFrame, ship_types: DataFrame
) -> DataFrame:
    joined = left_join(
        register,
        count_occurrences(areas.select("manager_country"), "area_rows"),
        ["manager_country"],
    )
    joined = left_join(
        joined,
        count_occurrences(ship_types.select("type_detail"), "typed_rows"),
        ["type_detail"],
    )
    role_rows = col("glimo").isNotNull().cast("int").alias("role_rows")
    return joined.select(
        "imo_no", lit(1).alias("register_rows"), "area_rows", "typed_rows", role_rows
    )


def _sum_counts_per_vessel(*source_counts: DataFrame) -> DataFrame:
    """Sum the per-vessel row counts of multiple sources in a single shuffle."""
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), source_counts
    ).dropna(subset="imo_no")
    return unioned.groupBy("imo_no").agg(
        *(total(col(name)).alias(name) for name in unioned.columns[1:])
    )


def _with_counts(fleet: DataFrame, counts: DataFrame) -> DataFrame:
    return left_join(fleet, counts.withColumnRenamed("imo_no", "lr_no"), ["lr_no"])
