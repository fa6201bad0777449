"""Recipes for aggregates, crosstabs and group labels."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.config import CLASS_SOCIETIES, MANAGER_KEY
from fleetroll.functions.predicates import is_enrolled, is_japan_built, is_offer
from fleetroll.operators import aggregates, crosstab, groups
from fleetroll.operators.cleaning import clean_cells
from fleetroll.sources.catalog import read_table


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Japan-built ships by manager, country and area."""
    detail = read_table(spark, data_dir, "office_detail")
    return aggregates.group_count(
        detail, MANAGER_KEY, "japan_built_rows", where=is_japan_built()
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open offer fees by manager, country and area."""
    detail = read_table(spark, data_dir, "office_detail")
    return aggregates.group_sum(
        detail, MANAGER_KEY, "enrol_fee", "open_fee", where=is_offer()
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quoted fee by manager, country and area."""
    return aggregates.group_mean(
        read_table(spark, data_dir, "office_detail"),
        MANAGER_KEY,
        "enrol_fee",
        "mean_fee",
    )


def crosstab_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships by manager, country and area, pivoting on every class found in the data."""
    return crosstab.crosstab_dynamic(
        read_table(spark, data_dir, "office_detail"), MANAGER_KEY, "class1"
    )


def crosstab_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships by manager, country and area, pivoting on the configured class societies."""
    columns = {society.lower(): society for society in CLASS_SOCIETIES}
    return crosstab.crosstab_fixed(
        read_table(spark, data_dir, "office_detail"), MANAGER_KEY, "class1", columns
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned sheet rows, keeping the earliest upload of each."""
    cleaned = clean_cells(read_table(spark, data_dir, "sheet_rows"))
    return aggregates.distinct_rows(cleaned, arrival=["uploaded_on", "row_id"])


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct managers that have an enrolled ship."""
    detail = read_table(spark, data_dir, "office_detail")
    return aggregates.distinct_keys(
        detail, "manager_name", where=is_enrolled(), drop_null=True
    )


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sister group's row count to each register row."""
    return groups.group_size(
        read_table(spark, data_dir, "ship_register").select("imo_no", "glimo"), "glimo"
    )


def lead_sister_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full register with each row's sister group size and role."""
    return groups.assign_sister_roles(
        read_table(spark, data_dir, "ship_register"), "glimo", "dob"
    )
