"""Validation and internal consistency checks for the ship register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    trim,
    zeroifnull,
)

from fleetroll.config import CLASS_SOCIETIES
from fleetroll.functions.dates import is_year_month
from fleetroll.functions.labels import concat_matching_labels
from fleetroll.functions.numbers import total
from fleetroll.functions.text import blank_to_null, sorted_join
from fleetroll.operators.aggregates import count_occurrences, find_duplicate_keys
from fleetroll.operators.joins import join_on
from fleetroll.sources.tables import overwrite_table

COMPARED_COLUMNS = (
    "ship_name",
    "manager_name",
    "manager_country",
    "type_detail",
    "class1",
    "gb_owner",
    "gt",
    "dob",
    "glimo",
)


def validate_register(ship_register: DataFrame, target: str) -> DataFrame:
    """Split the register into an accepted and a quarantine table, and return the quarantined rows."""
    flagged = ship_register.withColumn("broken_rules", broken_rules())
    overwrite_table(
        flagged.where(isnull("broken_rules")).drop("broken_rules"), f"{target}/accepted"
    )
    return overwrite_table(
        flagged.where(isnotnull("broken_rules")), f"{target}/quarantine"
    )


def broken_rules() -> Column:
    """Return the comma-separated validation rules that a register row fails, or null for a valid row."""
    return concat_matching_labels(
        {
            "manager_missing": blank_to_null(trim("manager_name")).isNull(),
            "country_missing": blank_to_null(trim("manager_country")).isNull(),
            "class_unlisted": isnull("class1") | ~col("class1").isin(*CLASS_SOCIETIES),
            "dob_invalid": ~is_year_month(col("dob")),
            "tonnage_missing": zeroifnull("gt") <= 0,
        }
    )


def register_conflicts(register: DataFrame) -> DataFrame:
    """Return one row per vessel and column with conflicting non-null values."""
    duplicates = join_on(
        register, find_duplicate_keys(register, ["imo_no"]), ["imo_no"], "left_semi"
    )
    as_strings = duplicates.select(
        "imo_no", *(col(column).cast("string") for column in COMPARED_COLUMNS)
    )
    value_counts = count_occurrences(
        as_strings.unpivot("imo_no", None, "column_name", "value")
    )
    return (
        value_counts.groupBy("imo_no", "column_name")
        .agg(
            count("value").alias("distinct_values"),
            sorted_join(collect_list("value"), "|").alias("value_list"),
            total(col("copies"), isnull("value")).alias("null_rows"),
        )
        .where(col("distinct_values") > 1)
    )
