"""Recipes for the column expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fleetroll.config import CLASS_SOCIETIES, MANAGER_KEY
from fleetroll.domain.enrolment import rename_to_imo_no, get_distinct_vessels
from fleetroll.functions import labels, numbers
from fleetroll.functions.predicates import is_enrolled, is_own_class
from fleetroll.functions.text import strip
from fleetroll.operators.aggregates import drop_null_keys
from fleetroll.operators.crosstab import crosstab_fixed
from fleetroll.operators.joins import with_membership_flag
from fleetroll.sources.catalog import read_table, read_tables


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet row's vessel number to a string key, removing the ``.0`` that spreadsheets add."""
    key = numbers.key_to_string(col("imo_no"))
    return read_table(spark, data_dir, "sheet_rows").select(
        "row_id", key.alias("vessel_key")
    )


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet row's fee as a number, returning null for non-numeric values."""
    fee = numbers.to_number(strip("approx_enrol_fee"))
    return read_table(spark, data_dir, "sheet_rows").select("row_id", fee.alias("fee"))


def zero_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each register row's ship length to whole metres, defaulting to 0 if missing."""
    metres = numbers.zero_int(col("lbp"))
    return read_table(spark, data_dir, "ship_register").select(
        "imo_no", metres.alias("metres")
    )


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each report row's ship counts across the configured class societies."""
    columns = {society: society for society in CLASS_SOCIETIES}
    counts = crosstab_fixed(
        read_table(spark, data_dir, "office_detail"), MANAGER_KEY, "class1", columns
    )
    return counts.select(
        *MANAGER_KEY, numbers.row_total(columns).alias("listed_class_rows")
    )


def capped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report row's own-class ship count into enrolled (upper bound) and not enrolled (lower bound)."""
    capped, remainder = numbers.split_at_cap(col("lr_rows"), col("csi"))
    return _build_report_rows(spark, data_dir).select(
        *MANAGER_KEY, capped.alias("csi_lr"), remainder.alias("not_csi_lr")
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report row's fee per enrolled ship, or 0 if no ships are enrolled."""
    ratio = numbers.safe_ratio(col("enrolled_fee"), col("csi"))
    return _build_report_rows(spark, data_dir).select(
        *MANAGER_KEY, ratio.alias("fee_per_ship")
    )


def compare_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each report row has more enrolled ships than own-class ships."""
    flag = labels.fleet_size_flag(col("csi"), col("lr_rows"))
    return _build_report_rows(spark, data_dir).select(
        *MANAGER_KEY, flag.alias("beyond_own_class")
    )


def priority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fleet list row by status, falling back to ``transfer`` if it has a model, then to project type."""
    fleet, models = read_tables(spark, data_dir, "fleet_list", "model_list")
    flagged = with_membership_flag(
        rename_to_imo_no(fleet), get_distinct_vessels(models), ["imo_no"], "transfer"
    )
    return flagged.select(
        "imo_no",
        labels.priority_label("status", ["transfer"], "project_type").alias("label"),
    )


def _build_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    detail = drop_null_keys(read_table(spark, data_dir, "office_detail"), MANAGER_KEY)
    return detail.groupBy(*MANAGER_KEY).agg(
        count_if(is_enrolled()).alias("csi"),
        count_if(is_own_class()).alias("lr_rows"),
        numbers.total(col("enrol_fee"), is_enrolled()).alias("enrolled_fee"),
    )
