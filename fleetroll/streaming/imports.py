"""Streaming ingestion of sheet rows and list exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, try_element_at

from fleetroll.functions.fields import decode_field_names, get_field_text
from fleetroll.functions.numbers import vessel_number
from fleetroll.layouts import MARKET_SHEET
from fleetroll.operators.cleaning import clean_cells
from fleetroll.sources.list_pages import page_items, parse_pages, unusable_pages
from fleetroll.sources.tables import ParquetTable
from fleetroll.streaming.runtime import (
    consume_batches,
    deduplicate_stream,
    start,
    await_all_queries,
)


def import_sheet_rows(
    sheet_rows: DataFrame, target: str, every: str | None = None
) -> ParquetTable:
    """Clean incoming sheet rows, deduplicate them across batches and append the new ones."""
    rows_table = ParquetTable(sheet_rows.sparkSession, f"{target}/rows")
    consume_batches(
        deduplicate_stream(clean_cells(sheet_rows.select(*MARKET_SHEET.columns))),
        target,
        rows_table.append,
        every,
    )
    return rows_table


def import_list_items(
    list_pages: DataFrame, target: str, every: str | None = None
) -> ParquetTable:
    """Flatten incoming list pages, deduplicate items per export and quarantine failed pages.

    Failed pages are written by a separate stateless query, which keeps their bodies out of the state store.
    """
    spark = list_pages.sparkSession
    items_table = ParquetTable(spark, f"{target}/items")
    quarantine_table = ParquetTable(spark, f"{target}/unusable_pages")
    parsed_df = parse_pages(list_pages)
    decoded_df = page_items(parsed_df).withColumn(
        "fields", decode_field_names("fields")
    )
    raw_vessel_number = coalesce(
        *(try_element_at("fields", lit(field)) for field in ("LR_No", "LRNo"))
    )
    items_df = decoded_df.select(
        "export_id",
        "list_name",
        "item_id",
        vessel_number(raw_vessel_number).alias("imo_no"),
        get_field_text("fields", "Ship_Name").alias("ship_name"),
        get_field_text("fields", "Status").alias("status"),
    )
    await_all_queries(
        start(
            deduplicate_stream(items_df),
            f"{target}/checkpoint",
            items_table.append,
            every,
        ),
        start(
            unusable_pages(parsed_df),
            f"{target}/quarantine_checkpoint",
            quarantine_table.append,
            every,
        ),
    )
    return items_table
