"""Recipes for renaming, selecting, filtering, cleaning and sorting."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.config import CLASSIC, MANAGER_KEY, OFFER_STATUS, OWN_CLASS
from fleetroll.operators import cleaning, columns, ordered, profiling
from fleetroll.operators.crosstab import crosstab_fixed
from fleetroll.sources.catalog import read_table, read_tables


def rename_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the vessel numbers of the model list and the cases, renaming ``lr_no`` to ``imo_no`` where present."""
    models, cases = (
        columns.rename_if_present(table, {"lr_no": "imo_no"}).select("imo_no")
        for table in read_tables(spark, data_dir, "model_list", "case_summary")
    )
    return models.union(cases)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships by area, pivoting on ship type, and normalize the resulting column names."""
    labels = {ship_type: ship_type for ship_type in CLASSIC.ship_types}
    counts = crosstab_fixed(
        read_table(spark, data_dir, "office_detail"), ["area"], "ship_type", labels
    )
    return columns.normalize_column_names(counts)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the manager and owner of each registered ship."""
    register = read_table(spark, data_dir, "ship_register")
    return columns.select_columns(
        register, ["manager_name", "gb_owner", "imo_no", "ship_name"]
    )


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to own-class ships with an open offer."""
    detail = read_table(spark, data_dir, "office_detail")
    return cleaning.filter_equal(detail, {"class1": OWN_CLASS, "status": OFFER_STATUS})


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to enrolled ships, including those with a null status."""
    return cleaning.filter_not_equal(
        read_table(spark, data_dir, "office_detail"), "status", OFFER_STATUS
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the fleet list's numeric and string columns with zero."""
    return cleaning.fill_nulls(read_table(spark, data_dir, "fleet_list"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of whitespace in the market sheet to a single space."""
    return cleaning.collapse_whitespace(read_table(spark, data_dir, "sheet_rows"))


def strip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the market sheet columns used in aggregations."""
    columns_to_strip = [
        "technical_manager",
        "ship_type_profile_main",
        "classgroup",
        "approx_enrol_fee",
    ]
    return cleaning.strip_columns(
        read_table(spark, data_dir, "sheet_rows"), columns_to_strip
    )


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest SQL type for each column of the office detail."""
    return profiling.profile_column_types(read_table(spark, data_dir, "office_detail"))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by manager, country and area, in the sort order used for published reports."""
    counts = read_table(spark, data_dir, "office_detail").groupBy(*MANAGER_KEY).count()
    return ordered.order_report(
        counts.withColumnRenamed("count", "ship_rows"), MANAGER_KEY
    )
