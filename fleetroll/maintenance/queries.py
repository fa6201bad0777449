"""Run the maintenance jobs on a data directory, starting from empty tables in the shared working directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.functions.dates import epoch_seconds
from fleetroll.maintenance import fleet, list_items, register, vessel_report
from fleetroll.maintenance.status_history import load_changes
from fleetroll.operators.batching import split_by_range, ensure_parallelism
from fleetroll.sources.catalog import read_table, read_tables, table_paths
from fleetroll.workspace import new_scratch_path

# Number of sequential batches used to backfill from a table that holds a feed's full history.
_BACKFILL_LOADS = 3


def analytics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all uploads and return ship counts and fees per manager, using each vessel's latest row."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return vessel_report.refresh_vessel_report(
        sheet_rows, new_scratch_path(spark, "vessel-report")
    )


def list_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports and return the latest version of every list item."""
    target = new_scratch_path(spark, "list-items")
    pages = read_table(spark, data_dir, "list_pages")
    for batch in split_by_range(pages, epoch_seconds("fetched_at"), _BACKFILL_LOADS):
        items = list_items.upsert_items(ensure_parallelism(batch), target)
    return list_items.build_item_overview(items)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all changes in arrival order and return every vessel's status periods."""
    target = new_scratch_path(spark, "status-history")
    changes = read_table(spark, data_dir, "fleet_changes")
    for batch_index, batch in enumerate(
        split_by_range(changes, epoch_seconds("received_at"), _BACKFILL_LOADS)
    ):
        history = load_changes(batch, target, f"backfill-{batch_index}")
    return history


def fleet_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the fleet list, ignoring stale ones."""
    tables = read_tables(spark, data_dir, "fleet_list", "fleet_changes")
    merged = fleet.merge_fleet_list(*tables, new_scratch_path(spark, "fleet-list"))
    return merged.select(
        "lr_no",
        "ship_name",
        "client_name",
        "status",
        "contract_signed_date",
        "last_updated",
    )


def detail_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changed vessels and return the stored vessel detail."""
    return fleet.refresh_detail(
        spark, table_paths(data_dir), new_scratch_path(spark, "detail-refresh")
    )


def register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered workbooks and return the refreshed register."""
    tables = read_tables(spark, data_dir, "ship_register", "landed_files")
    return register.refresh_register(
        *tables, new_scratch_path(spark, "register-refresh")
    )


def register_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the register into one golden record per vessel."""
    ship_register = read_table(spark, data_dir, "ship_register")
    return register.store_golden_records(
        ship_register, new_scratch_path(spark, "golden-register")
    )
