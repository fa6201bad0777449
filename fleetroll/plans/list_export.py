"""Export raw JSON list pages to one flat CSV table per list."""

from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    sort_array,
    try_element_at,
)

from fleetroll.functions.fields import SYSTEM_FIELDS, decode_field_names, drop_fields
from fleetroll.functions.names import named, make_names_unique
from fleetroll.operators.crosstab import check_pivot_width, collect_pivot_values
from fleetroll.sources.catalog import read_pages
from fleetroll.sources.csv_files import read_written_csv, write_csv
from fleetroll.sources.list_pages import explode_page_items, parse_pages, unusable_pages
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.workspace import materialize

ID_FIELD = "id"
_NUM_BUCKETS = 256
_CELL_SCHEMA = "list_name string, item_id string, field_name string, field_value string"


def run(
    spark: SparkSession, source: str, target: str, list_name: str | None = None
) -> DataFrame:
    """Flatten raw list pages into one CSV folder per list under the target.

    Each CSV has one row per item: its id, then every field that occurs in the list, sorted by name.
    Empty lists produce no folder. Returns the non-blank cells that were written, one per row.
    """
    items = prepare_export_items(
        read_pages(spark, source, list_name), f"{target}/unusable_pages"
    )
    cell_dfs = []
    for name, fields in _fields_by_list(items):
        flattened_df = flatten_fields(filter_items_by_list(items, name), fields)
        folder = list_folder(target, name)
        header = [ID_FIELD, *fields]
        write_csv(flattened_df, folder, header)
        cell_dfs.append(
            _unpivot_populated_cells(
                read_written_csv(spark, folder, flattened_df.schema), name, header
            )
        )
    return (
        reduce(DataFrame.unionByName, cell_dfs)
        if cell_dfs
        else spark.createDataFrame([], _CELL_SCHEMA)
    )


def list_folder(target: str, list_name: str) -> str:
    """Return a list's CSV output path. The name comes from the data, so it is escaped to prevent path traversal."""
    return f"{target}/list-{quote(list_name, safe='')}"


def prepare_export_items(pages: DataFrame, quarantine: str) -> DataFrame:
    """Parse the pages once, quarantine invalid ones, and return each item with its exportable fields.

    Field names are decoded. System fields and any field that would collide with the item's id are dropped.
    """
    fields = drop_fields(decode_field_names("fields"), [*SYSTEM_FIELDS, ID_FIELD])
    parsed_df = explode_page_items(parse_pages(pages)).withColumns(
        {"fields": fields, "shelf": _bucket_id(col("list_name"))}
    )
    parsed_df = materialize(parsed_df, partition_by="shelf")
    write_quarantine(unusable_pages(parsed_df), quarantine)
    return parsed_df.dropna(subset="item_id").select(
        "list_name", "item_id", "fields", "shelf"
    )


def filter_items_by_list(items: DataFrame, list_name: str) -> DataFrame:
    """Filter the output of :func:`prepare_export_items` to one list. Partition pruning skips most other lists."""
    return items.where(
        (col("shelf") == _bucket_id(lit(list_name))) & (col("list_name") == list_name)
    )


def field_name_union(items: DataFrame) -> DataFrame:
    """Return the distinct (list_name, field_name) pairs. Items without fields produce a null field name."""
    return items.select(
        "list_name", explode_outer(map_keys("fields")).alias("field_name")
    ).distinct()


def flatten_fields(
    items: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per item with the ``keep`` columns, its id, and one column per field (null if missing).

    ``fields`` defaults to all fields present in the data, in code point order.
    """
    if fields is None:
        fields = [
            name
            for (name,) in collect_pivot_values(
                items.select(explode(map_keys("fields")))
            )
        ]
    values = (try_element_at("fields", lit(field)) for field in fields)
    return items.select(*keep, "item_id", *values).toDF(
        *make_names_unique([*keep, ID_FIELD, *fields])
    )


def _bucket_id(list_name: Column) -> Column:
    return pmod(F.hash(list_name), lit(_NUM_BUCKETS))


def _fields_by_list(items: DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Yield each list name with its sorted field names. The pivot width limit is checked per list."""
    list_fields_df = (
        field_name_union(items)
        .groupBy("list_name")
        .agg(sort_array(collect_list("field_name")))
    )
    for name, fields in list_fields_df.toLocalIterator():
        check_pivot_width(items.sparkSession, len(fields))
        yield name, fields


def _unpivot_populated_cells(
    df: DataFrame, list_name: str, header: Sequence[str]
) -> DataFrame:
    cells = map_from_arrays(lit(list(header)), array(*map(named, df.columns)))
    return df.select(
        lit(list_name).alias("list_name"),
        coalesce(ID_FIELD, lit("")).alias("item_id"),
        explode(cells).alias("field_name", "field_value"),
    ).dropna(subset="field_value")
