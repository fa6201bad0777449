"""End-to-end pipelines from source files to reports. Completed stages are skipped on restart.

Each pipeline writes its outputs under one target folder. Rerunning with the same ``run_id`` resumes
that run; a new ``run_id`` reruns every stage.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import map_contains_key, size

from fleetroll.config import CLASSIC, ReportProfile
from fleetroll.domain.enrolment import rename_to_imo_no
from fleetroll.domain.sheet import LABEL_COLUMNS
from fleetroll.functions.fields import get_field_text
from fleetroll.functions.numbers import vessel_number
from fleetroll.layouts import MARKET_SHEET
from fleetroll.operators.columns import MissingColumnsError
from fleetroll.operators.joins import join_on
from fleetroll.operators.sieve import BloomFilter
from fleetroll.plans import manager_summary, sheet_import
from fleetroll.plans.list_export import prepare_export_items, filter_items_by_list
from fleetroll.plans.manager_analytics import REQUIRED_LAYOUT, manager_analytics
from fleetroll.plans.vessel_detail import DetailSources, vessel_detail
from fleetroll.sources.catalog import conform_to_layout, read_deliveries, read_pages
from fleetroll.sources.csv_files import write_csv
from fleetroll.sources.files import HadoopPath
from fleetroll.sources.loading import MONEY
from fleetroll.sources.tables import ParquetTable
from fleetroll.sources.typed_tables import TypedFolderTable
from fleetroll.workspace import materialize

logger = logging.getLogger(__name__)

# For each list, the vessel number field and the source fields for its other columns.
_NUMBER_FIELDS = {"fleet": "LR_No", "models": "LRNo"}
_TEXT_FIELDS = {
    "fleet": {
        "ship_name": "Ship_Name",
        "client_name": "Client_Name",
        "status": "Status",
        "contract_signed_date": "Contract_Signed_Date",
    },
    "models": {},
}


def run_stages(
    spark: SparkSession, target: str, run_id: str, **stages: Callable[[], None]
) -> None:
    """Run the stages in order, skipping those already completed for this run.

    The completion marker is written only after a stage returns, so each stage must be idempotent.
    """
    for name, stage in stages.items():
        marker = HadoopPath(spark, f"{target}/finished_stages/{run_id}/{name}")
        if marker.exists():
            logger.info("Skipping %s, which run %s has finished", name, run_id)
        else:
            stage()
            marker.publish_text("")


def sources_to_summary(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: str,
    run_id: str,
    profile: ReportProfile = CLASSIC,
) -> DataFrame:
    """Build and store the vessel detail, then summarise it per manager. Both are also written as CSV."""
    inputs = DetailSources.read(spark, sources)
    detail_table = ParquetTable(spark, f"{target}/detail")
    summary_table = ParquetTable(spark, f"{target}/summary")

    def build_detail() -> None:
        detail_table.replace(vessel_detail(inputs, profile), run_id)
        write_csv(detail_table.read(), f"{target}/detail_csv")

    def build_summary() -> None:
        summary_table.replace(
            manager_summary.manager_summary(detail_table.read(), profile), run_id
        )
        manager_summary.write_summary(summary_table.read(), f"{target}/summary_csv")

    run_stages(spark, target, run_id, detail=build_detail, summary=build_summary)
    return summary_table.read()


def workbooks_to_analytics(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    tab: str = MARKET_SHEET.tab,
    money: str = MONEY,
) -> DataFrame:
    """Import the market sheet's workbooks, then build the manager analytics from the stored table.

    Rows loaded by earlier runs are skipped, so the source folder does not need to be cleared between runs.
    """
    sheet_table = TypedFolderTable(spark, f"{target}/sheet", LABEL_COLUMNS)
    report_table = ParquetTable(spark, f"{target}/latest_report")

    def import_sheet() -> None:
        files = read_deliveries(spark, source, sheet_import.FEED)
        cleaned_df = sheet_import.clean_workbooks(
            files, f"{target}/rejected_files", tab
        )
        if not cleaned_df.isEmpty():
            sheet_table.append(
                join_on(
                    cleaned_df,
                    sheet_table.read_or_empty(cleaned_df),
                    cleaned_df.columns,
                    "left_anti",
                ),
                run_id,
            )

    def build_analytics() -> None:
        sheet_df = sheet_table.read_or_empty(
            spark.createDataFrame([], REQUIRED_LAYOUT.ddl)
        )
        analytics = manager_analytics(conform_to_layout(sheet_df, REQUIRED_LAYOUT))
        analytics.write_csv(f"{target}/analytics_csv")
        analytics.keep_oversized(money, f"{target}/oversized_figures", run_id)
        ParquetTable(spark, f"{target}/analytics").append(
            analytics.table_rows(money), run_id
        )
        report_table.replace(analytics.compact(), run_id)

    run_stages(spark, target, run_id, sheet=import_sheet, analytics=build_analytics)
    return report_table.read()


def lists_to_detail(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: str,
    run_id: str,
    profile: ReportProfile = CLASSIC,
) -> DataFrame:
    """Build the vessel detail from each site's latest export of the fleet list and the model list.

    ``sources`` must provide ``list_pages`` instead of ``fleet_list`` and ``model_list``.
    """
    list_tables = {
        name: ParquetTable(spark, f"{target}/{name}") for name in _NUMBER_FIELDS
    }
    detail_table = ParquetTable(spark, f"{target}/detail")

    def export_lists() -> None:
        items = prepare_export_items(
            _filter_latest_exports(read_pages(spark, sources["list_pages"])),
            f"{target}/unusable_pages",
        )
        for name, table in list_tables.items():
            table.replace(_extract_list_rows(items, name), run_id)

    def build_detail() -> None:
        fleet_df, models_df = (
            _require_vessel_number_field(list_tables[name].read(), name)
            for name in ("fleet", "models")
        )
        inputs = DetailSources.read(
            spark, sources, fleet_list=fleet_df, model_list=models_df
        )
        # The join drops vessels that are not in the fleet list, so pre-filter them to reduce the shuffle.
        bloom_filter = BloomFilter.of(rename_to_imo_no(fleet_df), "imo_no").stored()
        detail_table.replace(
            vessel_detail(inputs, profile, vessels=bloom_filter), run_id
        )
        write_csv(detail_table.read(), f"{target}/detail_csv")

    run_stages(spark, target, run_id, lists=export_lists, detail=build_detail)
    return detail_table.read()


def _filter_latest_exports(pages: DataFrame) -> DataFrame:
    latest_df = materialize(
        pages.groupBy("site_id", "list_name").agg(F.max("export_id").alias("export_id"))
    )
    return join_on(pages, latest_df, latest_df.columns, "left_semi")


def _extract_list_rows(items: DataFrame, list_name: str) -> DataFrame:
    columns = {
        column: get_field_text("fields", field)
        for column, field in _TEXT_FIELDS[list_name].items()
    }
    columns["lr_no"] = vessel_number(
        get_field_text("fields", _NUMBER_FIELDS[list_name])
    )
    return filter_items_by_list(items, list_name).withColumns(columns)


def _require_vessel_number_field(rows: DataFrame, list_name: str) -> DataFrame:
    """Raise if the list has fields but no row contains the vessel number field.

    Otherwise, a renamed source field would silently produce an empty detail.
    """
    field = _NUMBER_FIELDS[list_name]
    populated_df = rows.where(size("fields") > 0)
    if (
        populated_df.where(map_contains_key("fields", field)).isEmpty()
        and not populated_df.isEmpty()
    ):
        raise MissingColumnsError(f"The {list_name} list", [field])
    return rows
