"""Data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.layouts import MARKET_SHEET
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.cleaning import collapse_whitespace
from fleetroll.operators.profiling import profile_column_types
from fleetroll.quality import fees, joins, lookups, profiles, reconciliation, register
from fleetroll.sources.catalog import read_table, read_tables
from fleetroll.workspace import new_scratch_path


def fleet_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fleet list row is a transfer, is registered and has a case."""
    tables = read_tables(
        spark, data_dir, "fleet_list", "model_list", "ship_register", "case_summary"
    )
    return joins.fleet_match_flags(*tables)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet list rows dropped by the vessel detail joins, with the reason for each."""
    table_names = (
        "fleet_list",
        "ship_register",
        "case_summary",
        "country_areas",
        "ship_types",
    )
    return joins.join_losses(*read_tables(spark, data_dir, *table_names))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessels that fan out in the vessel detail joins, with each source's fan-out factor."""
    table_names = (
        "fleet_list",
        "ship_register",
        "case_summary",
        "country_areas",
        "model_list",
        "ship_types",
    )
    return joins.join_fanout(*read_tables(spark, data_dir, *table_names))


def duplicate_fee_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate detail rows inflate the classic summary's own-class fee total."""
    return fees.duplicate_fee_inflation(read_table(spark, data_dir, "office_detail"))


def summary_profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager summary metrics that the corrected profile would change, with old and new values."""
    return profiles.profile_differences(read_table(spark, data_dir, "office_detail"))


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted fees that are outliers for their ship type, such as data entry errors."""
    return fees.fee_outliers(read_table(spark, data_dir, "office_detail"))


def unmapped_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register countries and detailed types that are missing from the lookup tables."""
    return lookups.unmapped_values(
        *read_tables(spark, data_dir, "ship_register", "country_areas", "ship_types")
    )


def tariff_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ship type for missing, misspelt or conflicting tariff entries."""
    tables = read_tables(
        spark, data_dir, "ship_register", "fleet_list", "ship_types", "fee_tariff"
    )
    return lookups.tariff_gaps(*tables)


def register_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined register rows, with the checked values and the validation rules they fail."""
    ship_register = read_table(spark, data_dir, "ship_register")
    rejected = register.validate_register(
        ship_register, new_scratch_path(spark, "register-validation")
    )
    return rejected.select(
        "imo_no",
        "manager_name",
        "manager_country",
        "class1",
        "dob",
        "gt",
        "broken_rules",
    )


def register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels with conflicting register rows, and the columns that conflict."""
    return register.register_conflicts(read_table(spark, data_dir, "ship_register"))


def ship_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet list entries whose ship name differs from the register's, with the edit distance."""
    return reconciliation.ship_name_mismatches(
        *read_tables(spark, data_dir, "fleet_list", "ship_register")
    )


def sheet_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the market sheet with the register, flagging unmatched vessels and manager or class mismatches."""
    return reconciliation.reconcile_sheet(
        *read_tables(spark, data_dir, "sheet_rows", "ship_register")
    )


def sheet_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest SQL type that fits every value of each market sheet column."""
    sheet = read_table(spark, data_dir, "sheet_rows").select(*MARKET_SHEET.columns)
    return profile_column_types(collapse_whitespace(ensure_parallelism(sheet)))
