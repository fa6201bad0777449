"""Entry points that fit each model on a data directory, writing outputs and metrics to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.models import (
    anomalies,
    imputation,
    propensity,
    segments,
    ship_types,
    sister_groups,
)
from fleetroll.sources.catalog import read_table, read_tables
from fleetroll.workspace import new_scratch_path


def ship_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the reporting type from size for each ship with valid measurements."""
    tables = read_tables(spark, data_dir, "ship_register", "ship_types")
    return ship_types.classify_ship_types(
        *tables, new_scratch_path(spark, "ship-types")
    )


def lbp_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's length, imputed from tonnage and type where it is missing from the register."""
    return imputation.impute_lengths(
        read_table(spark, data_dir, "ship_register"), new_scratch_path(spark, "lengths")
    )


def sheet_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's fee, imputed where it is missing."""
    return imputation.estimate_fees(
        read_table(spark, data_dir, "sheet_rows"), new_scratch_path(spark, "fees")
    )


def enrolment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an enrolment propensity score for each registered ship."""
    tables = read_tables(spark, data_dir, "ship_register", "fleet_list")
    return propensity.score_propensity(*tables, new_scratch_path(spark, "propensity"))


def manager_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each manager to one of six sales segments."""
    return segments.segment_managers(
        read_table(spark, data_dir, "office_detail"),
        new_scratch_path(spark, "segments"),
    )


def sister_group_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sister group for ships that lack one."""
    ship_register = read_table(spark, data_dir, "ship_register")
    return sister_groups.infer_sister_groups(
        ship_register, new_scratch_path(spark, "sister-groups")
    )


def register_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank register rows by anomaly score relative to their ship type and sister group."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "ship_register"))
