"""Run the main jobs and pipelines against a data folder, writing output to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.config import CORRECTED
from fleetroll.plans import company_summary, routes, single_detail
from fleetroll.plans import list_export as export_job
from fleetroll.plans import manager_analytics as analytics_job
from fleetroll.plans import manager_summary as summary_job
from fleetroll.plans import sheet_import as import_job
from fleetroll.plans import vessel_detail as detail_job
from fleetroll.sources.catalog import read_table, table_path, table_paths
from fleetroll.workspace import new_scratch_path

_RUN_ID = "first"


def list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every list as a flat CSV, and return the written cells."""
    return export_job.run(
        spark,
        table_path(data_dir, "list_pages"),
        new_scratch_path(spark, "list-export"),
    )


def sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the market sheet's workbooks into a table, and return the cleaned rows."""
    output_dir = new_scratch_path(spark, "sheet-import")
    source = table_path(data_dir, "landed_files")
    return import_job.run(
        spark, source, f"{output_dir}/sheet", quarantine=f"{output_dir}/rejected_files"
    )


def manager_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manager's ships by type and class, with the total and mean fee."""
    output_dir = new_scratch_path(spark, "manager-analytics")
    return analytics_job.run(
        spark,
        table_path(data_dir, "sheet_rows"),
        f"{output_dir}/csv",
        f"{output_dir}/table",
    )


def vessel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fleet sources into one table with sister role, enrolment type and fee."""
    return detail_job.run(
        spark, table_paths(data_dir), new_scratch_path(spark, "vessel-detail")
    )


def vessel_detail_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vessel detail with separate fees for transfers and sisters of enrolled ships."""
    return detail_job.run(
        spark,
        table_paths(data_dir),
        new_scratch_path(spark, "vessel-detail"),
        CORRECTED,
    )


def manager_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the offices' vessel detail into sales opportunities per manager, country and area."""
    return summary_job.run(
        spark,
        table_path(data_dir, "office_detail"),
        new_scratch_path(spark, "manager-summary"),
    )


def manager_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manager summary with yachts, whole-fleet flags and prospects, without squaring duplicate counts."""
    source = table_path(data_dir, "office_detail")
    return summary_job.run(
        spark, source, new_scratch_path(spark, "manager-summary"), CORRECTED
    )


def detail_one_row_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected vessel detail from sources deduplicated by vessel and lookup key to avoid double counting."""
    return single_detail.run(
        spark, table_paths(data_dir), new_scratch_path(spark, "single-detail")
    )


def summary_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected summary per company, merging spelling variants of each manager's name."""
    return company_summary.run(
        read_table(spark, data_dir, "office_detail"),
        new_scratch_path(spark, "company-summary"),
    )


def sources_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales report pipeline: raw sources to the stored vessel detail to the manager summary."""
    return routes.sources_to_summary(
        spark, table_paths(data_dir), new_scratch_path(spark, "sales-report"), _RUN_ID
    )


def workbooks_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market sheet pipeline: workbooks to the stored table to the manager analytics."""
    source = table_path(data_dir, "landed_files")
    return routes.workbooks_to_analytics(
        spark, source, new_scratch_path(spark, "market-sheet"), _RUN_ID
    )


def lists_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vessel detail directly from the latest exports of the fleet and model lists."""
    return routes.lists_to_detail(
        spark,
        table_paths(data_dir),
        new_scratch_path(spark, "lists-to-detail"),
        _RUN_ID,
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled ships and ships with an offer for each summary row."""
    return _summary_section(spark, data_dir, summary_job.status_counts)


def class_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of unenrolled own-class ships for each summary row."""
    return _summary_section(spark, data_dir, summary_job.class_gap)


def coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the enrolled and own-class counts with the fleet total for each summary row."""
    return _summary_section(spark, data_dir, summary_job.coverage_flags)


def client_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open offers on existing clients' own-class ships for each summary row."""
    return _summary_section(spark, data_dir, summary_job.client_opportunity)


def prospect_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales opportunities per summary row for managers with no enrolled or own-class ships."""
    return _summary_section(spark, data_dir, summary_job.prospect_opportunity)


def _summary_section(
    spark: SparkSession, data_dir: str, section: summary_job.Section
) -> DataFrame:
    return summary_job.manager_summary(
        read_table(spark, data_dir, "office_detail"), sections=[section]
    )
