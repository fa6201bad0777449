"""Parse landed responses from the paginated list API into items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)

from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.text import blank_to_null
from fleetroll.operators.columns import with_column_evaluated_once

USABLE = "usable"
ERROR = "error"
MALFORMED = "malformed"

PAGE_COLUMNS = (
    "page_id",
    "site_id",
    "list_name",
    "export_id",
    "url",
    "fetched_at",
    "http_status",
)

# Keep items as JSON strings initially, so that one malformed item cannot invalidate the whole page.
_PAGE_FIELDS = ("value: array<string>", "`@odata.nextLink`: string")
_ITEM_SCHEMA = "id string, fields map<string, string>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_page_files(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read a single export, stored as one JSON file per page, with the schema of the ``list_pages`` table."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        xxhash64("_metadata.file_path").alias("page_id"),
        lit(0).cast("bigint").alias("site_id"),
        lit(list_name).alias("list_name"),
        lit(0).cast("bigint").alias("export_id"),
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(None).cast("int").alias("http_status"),
        col("value").alias("body"),
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``page_state``, ``items`` and ``next_link``, classifying each page by its response body only.

    A JSON object with a ``value`` array is usable, any other JSON object is an error, and everything
    else is malformed. Only unusable pages keep their ``body``.
    """
    parsed_df = with_column_evaluated_once(
        pages_df, "_page", _parse_json_object("body", *_PAGE_FIELDS)
    )
    is_usable = isnotnull("_page.value")
    return parsed_df.withColumns(
        {
            "body": when(~is_usable, col("body")),
            "page_state": first_matching_label(
                {USABLE: is_usable, ERROR: _parse_json_object("body").isNotNull()},
                MALFORMED,
            ),
            "items": col("_page.value"),
            "next_link": blank_to_null(col("_page")["@odata.nextLink"]),
        }
    ).drop("_page")


def usable_pages(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages that have an items array, even an empty one."""
    return parsed.where(isnotnull("items")).drop("body", "page_state")


def unusable_pages(parsed: DataFrame) -> DataFrame:
    """Return the error and malformed pages with their raw body and rejection reason."""
    failed_df = parsed.where(col("page_state") != USABLE)
    return failed_df.select(*PAGE_COLUMNS, "body", col("page_state").alias("reason"))


def explode_page_items(parsed: DataFrame) -> DataFrame:
    """Explode to one row per item, with ``place``, ``item_id`` and raw ``fields``. Pages with no items keep one row."""
    exploded_df = parsed.select(
        "*", posexplode_outer("items").alias("place", "_text")
    ).drop("items")
    items_df = with_column_evaluated_once(
        exploded_df, "_item", from_json("_text", _ITEM_SCHEMA, _STRICT_JSON)
    )
    return items_df.withColumns(
        {"item_id": col("_item.id"), "fields": col("_item.fields")}
    ).drop("_text", "_item")


def page_items(parsed: DataFrame) -> DataFrame:
    """Return one row per item with a non-null ID, without deduplicating."""
    return (
        explode_page_items(parsed)
        .dropna(subset="item_id")
        .select(*PAGE_COLUMNS, "place", "item_id", "fields")
    )


def _parse_json_object(json_col: str, *fields: str) -> Column:
    """Parse ``fields`` from a column. Return null unless it is exactly one valid JSON object matching their types.

    The JSON reader stops after the first value, so the input is wrapped in an array that ends with a
    sentinel. Reaching the sentinel confirms that the object has no trailing content.
    """
    schema = f"`values` array<struct<{', '.join([*fields, '_end_of_text: boolean'])}>>, _corrupt_record string"
    wrapped_json = concat(
        lit('{"values": ['), json_col, lit(', {"_end_of_text": true}]}')
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = (
            parsed["_corrupt_record"].isNull()
            & (size(values) == 2)
            & get(values, 1)["_end_of_text"]
        )
        return when(is_valid, values[0])

    # Bind the result to a lambda argument so the JSON is parsed once rather than at every reference.
    return transform(array(from_json(wrapped_json, schema, _STRICT_JSON)), unwrap)[0]
