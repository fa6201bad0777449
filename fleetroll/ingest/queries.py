"""Load and audit queries that run on a data directory and write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.ingest import files, lists
from fleetroll.sources.catalog import read_pages, read_table, table_path
from fleetroll.workspace import new_scratch_path


def fleet_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all landed fleet CSV files."""
    return files.load_fleet_files(
        read_table(spark, data_dir, "landed_files"),
        new_scratch_path(spark, "fleet-files"),
    )


def area_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed country-to-area mapping with its occurrence count."""
    return files.load_area_files(
        read_table(spark, data_dir, "landed_files"),
        new_scratch_path(spark, "area-files"),
    )


def register_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all register workbooks, with their source file and row number."""
    landed_df = read_table(spark, data_dir, "landed_files")
    return files.load_register_workbooks(
        landed_df, new_scratch_path(spark, "register-files")
    ).drop("landed_at")


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be loaded, its row count, and whether it is a resent duplicate."""
    return files.audit_files(read_table(spark, data_dir, "landed_files"))


def list_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed pages, malformed pages and duplicate items for each list export."""
    return lists.audit_pages(_pages(spark, data_dir))


def list_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the fields of each list, with their completeness and when they appeared."""
    return lists.build_field_catalog(_pages(spark, data_dir))


def list_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log by diffing successive full exports of each list."""
    return lists.diff_exports(_pages(spark, data_dir))


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the page order of each export and detect missing pages."""
    return lists.trace_page_chains(_pages(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "list_pages"))
