"""Per-vessel reconciliation of the manually maintained lists against the register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    isnotnull,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from fleetroll.domain.sheet import clean_vessel_rows
from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.text import squeeze
from fleetroll.operators.aggregates import first_per_key, last_per_key
from fleetroll.operators.joins import join_on, left_join, semi_join
from fleetroll.workspace import materialize

_NORMALIZED_KEY = ("lr_no", "plain")


def ship_name_mismatches(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """Return fleet list ship names with no exact register match, each with the vessel's closest registered name."""
    listed = fleet.selectExpr("lr_no", "ship_name AS listed_name").dropna().distinct()
    registered = (
        register.selectExpr("imo_no AS lr_no", "ship_name AS register_name")
        .dropna()
        .distinct()
    )
    unmatched = join_on(
        listed, registered.toDF(*listed.columns), listed.columns, "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumn("plain", _normalize_for_matching("listed_name"))
    )
    candidates = semi_join(registered, unmatched, ["lr_no"]).withColumn(
        "plain", _normalize_for_matching("register_name")
    )
    unique_candidates = first_per_key(candidates, _NORMALIZED_KEY, ["register_name"])

    # An equi-join resolves names that differ only in case or spacing, so only the rest need an edit distance.
    normalized_matches = join_on(
        unmatched, unique_candidates, _NORMALIZED_KEY
    ).withColumn("edit_distance", lit(0))
    still_unmatched = join_on(
        unmatched, unique_candidates, _NORMALIZED_KEY, "left_anti"
    )
    candidate_pairs = join_on(
        still_unmatched,
        unique_candidates.withColumnRenamed("plain", "rival"),
        ["lr_no"],
    )
    scored_pairs = candidate_pairs.withColumn(
        "edit_distance", levenshtein("plain", "rival")
    ).drop("rival")
    closest_matches = first_per_key(
        scored_pairs, listed.columns, ["edit_distance", "register_name"]
    )
    return normalized_matches.unionByName(closest_matches).drop("plain")


def reconcile_sheet(sheet_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Report whether each vessel is in the sheet, the register or both, and whether its manager and class match."""
    sheet = sheet_rows.select(
        "imo_no", "uploaded_on", "row_id", "technical_manager", "classgroup"
    )
    latest = last_per_key(
        clean_vessel_rows(sheet), ["imo_no"], ["uploaded_on", "row_id"]
    )
    compared = left_join(register, latest, ["imo_no"]).select(
        "imo_no",
        lit(True).alias("registered"),
        _values_match("technical_manager", "manager_name").alias("manager_agrees"),
        _values_match("classgroup", "class1").alias("class_agrees"),
    )
    presence = {
        "sheet_only": count("registered") == 0,
        "register_only": count("row_id") == 0,
    }
    return (
        compared.unionByName(
            latest.select("imo_no", "row_id"), allowMissingColumns=True
        )
        .groupBy("imo_no")
        .agg(
            first_matching_label(presence, "both").alias("presence"),
            F.max("row_id").alias("sheet_row_id"),
            bool_or("manager_agrees").alias("manager_agrees"),
            bool_or("class_agrees").alias("class_agrees"),
        )
    )


def _normalize_for_matching(column: str) -> Column:
    return trim(regexp_replace(lower(column), " +", " "))


def _values_match(sheet_column: str, register_column: str) -> Column:
    return when(
        isnotnull("row_id"),
        lower(sheet_column).eqNullSafe(lower(squeeze(register_column))),
    )
