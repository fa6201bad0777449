"""Recipes for the readers and writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, to_json

from fleetroll.functions import fields
from fleetroll.layouts import MARKET_SHEET
from fleetroll.plans import list_export
from fleetroll.sources import loading
from fleetroll.sources.catalog import (
    read_deliveries,
    read_pages,
    read_table,
    read_tables,
    table_path,
)
from fleetroll.sources.csv_files import read_written_csv, write_csv
from fleetroll.sources.deliveries import extract_records, open_workbooks
from fleetroll.sources.list_pages import page_items, parse_pages
from fleetroll.sources.tables import ParquetTable
from fleetroll.workspace import materialize, new_scratch_path


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw market sheet tab of every delivered workbook, with file ID and row number."""
    files = read_deliveries(spark, table_path(data_dir, "landed_files"), "sheet")
    records = extract_records(
        open_workbooks(files, MARKET_SHEET.tab), MARKET_SHEET, loose_headers=True
    )
    return records.select("file_id", "row_no", *MARKET_SHEET.columns)


def list_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all items from valid list pages, including duplicates, with their fields as JSON."""
    return _read_list_items(spark, data_dir).select(
        "page_id", "place", "item_id", to_json("fields").alias("fields")
    )


def decode_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each item's field names and explode to one row per field."""
    decoded_fields = explode(fields.decode_field_names("fields")).alias(
        "field_name", "field_value"
    )
    return _read_list_items(spark, data_dir).select("page_id", "place", decoded_fields)


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the list service's system fields from each item and explode to one row per remaining field."""
    data_fields = explode(fields.drop_fields(fields.deduplicate_map_keys("fields")))
    return _read_list_items(spark, data_dir).select(
        "page_id", "place", data_fields.alias("field_name", "field_value")
    )


def field_name_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct decoded field names in each list."""
    items = _read_list_items(spark, data_dir).withColumn(
        "fields", fields.decode_field_names("fields")
    )
    return list_export.field_name_union(items).dropna()


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items of all lists into one table with list name, item ID and one column per field."""
    items = _read_list_items(spark, data_dir).withColumn(
        "fields", fields.decode_field_names("fields")
    )
    return list_export.flatten_fields(
        materialize(items.select("list_name", "item_id", "fields")), keep=["list_name"]
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register as CSV and read it back."""
    register = read_table(spark, data_dir, "ship_register")
    output_path = new_scratch_path(spark, "register-csv")
    write_csv(register, output_path)
    return read_written_csv(spark, output_path, register.schema)


def typed_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ship names and sizes to a table with INT, DECIMAL(10,2) and VARCHAR(255) columns."""
    sizes = read_table(spark, data_dir, "ship_register").select(
        "imo_no", "ship_name", "lbp", "gt", "dwt"
    )
    output_dir = new_scratch_path(spark, "ship-sizes")
    table = ParquetTable(spark, f"{output_dir}/sizes")
    loading.append_typed(sizes, table, f"{output_dir}/quarantine")
    return table.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each vessel's first known status from the fleet list, falling back to its earliest change record."""
    fleet, changes = read_tables(spark, data_dir, "fleet_list", "fleet_changes")
    fleet_statuses = fleet.selectExpr("lr_no", "status", "last_updated AS seen_at")
    change_statuses = changes.selectExpr("lr_no", "status", "changed_at AS seen_at")
    table = ParquetTable(spark, new_scratch_path(spark, "first-status"))
    for batch in (fleet_statuses, change_statuses):
        loading.insert_if_absent(
            batch, table, keys=["lr_no"], arrival=["seen_at", "status"]
        )
    return table.read_or_empty(fleet_statuses)


def _read_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_items(
        parse_pages(read_pages(spark, table_path(data_dir, "list_pages")))
    )
