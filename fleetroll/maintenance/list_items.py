"""Maintain the latest version of every list item by upserting pages as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, try_element_at

from fleetroll.functions.fields import deduplicate_map_keys
from fleetroll.operators.joins import semi_join
from fleetroll.sources.list_pages import explode_page_items, parse_pages, unusable_pages
from fleetroll.sources.tables import UpsertTable
from fleetroll.workspace import materialize

ITEM_KEY = ("site_id", "list_name", "item_id")

_OVERVIEW_FIELDS = {
    "status": "Status",
    "client_name": "Client_x0020_Name",
    "last_updated": "Last_x0020_Updated",
}


def upsert_items(list_pages: DataFrame, target: str) -> DataFrame:
    """Upsert one batch of pages into the items table and return the full table.

    An item's latest version fully replaces earlier ones, so loads are idempotent and may arrive in any order.
    """
    spark = list_pages.sparkSession
    table = UpsertTable(spark, f"{target}/items", ITEM_KEY)
    parsed = explode_page_items(parse_pages(list_pages))
    parsed = materialize(parsed.withColumn("fields", deduplicate_map_keys("fields")))
    UpsertTable(spark, f"{target}/unusable_pages", ["page_id"]).upsert(
        unusable_pages(parsed)
    )

    version_columns = ["page_id", "export_id", "fetched_at", "place", "fields"]
    items = parsed.dropna(subset="item_id")
    incoming = items.select(
        *ITEM_KEY, *version_columns, col("fetched_at").alias("first_fetched_at")
    )
    versions = semi_join(table.read_or_empty(incoming), incoming, ITEM_KEY).unionByName(
        incoming
    )
    latest = versions.groupBy(*ITEM_KEY).agg(
        max_by(
            struct(*version_columns), struct("fetched_at", "page_id", "place")
        ).alias("winner"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    table.upsert(latest.select(*ITEM_KEY, "winner.*", "first_fetched_at"))
    return table.read()


def build_item_overview(items: DataFrame) -> DataFrame:
    """Select each item's key, source metadata and most commonly used fields."""
    fields = (
        try_element_at("fields", lit(field)).alias(name)
        for name, field in _OVERVIEW_FIELDS.items()
    )
    return items.select(
        *ITEM_KEY, "page_id", "export_id", "fetched_at", "first_fetched_at", *fields
    )
