"""Audit list exports from their landed pages: completeness, schema drift, pagination order and item changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    max_by,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from fleetroll.functions.fields import decode_name, deduplicate_map_keys
from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.text import sorted_join
from fleetroll.operators.aggregates import last_per_key
from fleetroll.operators.columns import with_column_evaluated_once
from fleetroll.operators.graphs import rank_chain_nodes
from fleetroll.operators.joins import join_on, left_join
from fleetroll.operators.ordered import RangePartitionedWindow
from fleetroll.sources.list_pages import (
    ERROR,
    MALFORMED,
    USABLE,
    page_items,
    explode_page_items,
    parse_pages,
    usable_pages,
)
from fleetroll.workspace import materialize

LIST_KEY = ("site_id", "list_name")
EXPORT_KEY = (*LIST_KEY, "export_id")

# This query parameter appears in the URL of every page of an export except the first.
_PAGINATION_MARKER = "skiptoken"


def audit_pages(list_pages: DataFrame) -> DataFrame:
    """Summarize each export: page counts by state, total and distinct items, and whether the last page landed."""
    # Exploding produces one row per item, so count each page only on its first row.
    state = when(zeroifnull("place") == 0, col("page_state"))
    return (
        explode_page_items(parse_pages(list_pages))
        .groupBy(*EXPORT_KEY)
        .agg(
            count(state).alias("landed_pages"),
            *(
                count_if(state == name).alias(f"{name}_pages")
                for name in (USABLE, ERROR, MALFORMED)
            ),
            count("place").alias("item_count"),
            count_distinct("item_id").alias("distinct_items"),
            bool_or((state == USABLE) & isnull("next_link")).alias("reached_end"),
        )
    )


def build_field_catalog(list_pages: DataFrame) -> DataFrame:
    """Profile completeness and first/last seen times per list and decoded field name to detect schema drift."""
    items = explode_page_items(parse_pages(list_pages))
    decoded_df = items.withColumn(
        "names", reverse(transform(map_keys("fields"), decode_name))
    )
    entries = decoded_df.select(
        "list_name",
        "fetched_at",
        "names",
        posexplode("fields").alias("at", "raw", "value"),
    )
    field_name = decode_name(col("raw"))
    # When several of an item's fields decode to the same name, count only the last one.
    is_last_occurrence = size("names") - array_position("names", field_name) == col(
        "at"
    )
    return entries.groupBy("list_name", field_name.alias("field_name")).agg(
        count_distinct("raw").alias("raw_spellings"),
        count_if(is_last_occurrence).alias("items_with_field"),
        count_if(is_last_occurrence & (col("value") != "")).alias("items_filled"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def diff_exports(list_pages: DataFrame) -> DataFrame:
    """Return the items added, removed or edited between consecutive exports of each list."""
    pages = materialize(usable_pages(parse_pages(list_pages)))

    def get_latest_cells(export_id_col: str) -> Column:
        return F.max(when(col("seen_in") == col(export_id_col), col("version")))[
            "cells"
        ]

    group_cols = (*EXPORT_KEY, "item_id", "previous_export_id")
    diff_df = (
        join_on(
            _extract_item_versions(pages),
            _pair_consecutive_exports(pages),
            [*LIST_KEY, "seen_in"],
        )
        .groupBy(*group_cols)
        .agg(
            get_latest_cells("previous_export_id").alias("before"),
            get_latest_cells("export_id").alias("after"),
        )
    )
    changed_entries = concat(
        array_except("before", "after"), array_except("after", "before")
    )
    diff_df = with_column_evaluated_once(
        diff_df,
        "changed_fields",
        sorted_join(array_distinct(changed_entries["key"]), ","),
    )
    change_conditions = {
        "added": isnull("before"),
        "removed": isnull("after"),
        "edited": isnotnull("changed_fields"),
    }
    changes = diff_df.select(
        *group_cols,
        first_matching_label(change_conditions).alias("change_kind"),
        "changed_fields",
    )
    return changes.dropna(subset="change_kind")


def trace_page_chains(list_pages: DataFrame) -> DataFrame:
    """Follow next-page links to return each page's position and the state of its export's pagination chain."""
    pages = usable_pages(parse_pages(list_pages)).select(
        "export_id", "url", "page_id", "next_link"
    )
    latest_pages = materialize(last_per_key(pages, ["export_id", "url"], ["page_id"]))
    successors = latest_pages.selectExpr(
        "export_id", "url AS next_link", "page_id AS successor"
    )
    first_pages = latest_pages.where(~col("url").contains(_PAGINATION_MARKER))
    chain_starts = first_pages.groupBy("export_id").agg(F.min("page_id").alias("start"))
    linked_pages = left_join(
        left_join(latest_pages, successors, ["export_id", "next_link"]),
        chain_starts,
        ["export_id"],
    )

    positions = rank_chain_nodes(
        linked_pages.selectExpr(
            "page_id AS node", "successor", "page_id = start AS is_start"
        )
    )
    ranked_pages = join_on(
        linked_pages,
        positions.selectExpr("node AS page_id", "CAST(place AS int) AS page_no"),
        ["page_id"],
    )
    end_state = first_matching_label(
        {"complete": isnull("next_link"), "broken": isnull("successor")}, "loop"
    )
    chain_state = coalesce(max_by(end_state, "page_no"), lit("no_start"))
    export_states = ranked_pages.groupBy("export_id").agg(
        chain_state.alias("chain_state")
    )
    return join_on(ranked_pages, export_states, ["export_id"]).select(
        "export_id", "page_id", "page_no", "chain_state"
    )


def _pair_consecutive_exports(pages: DataFrame) -> DataFrame:
    """Pair consecutive exports of each list, with one row per side of the pair so items can join on ``seen_in``."""
    exports = RangePartitionedWindow.of(
        pages.select(*EXPORT_KEY).distinct(), LIST_KEY, ["export_id"]
    )
    pairs = exports.previous("previous_export_id", col("export_id")).rows.dropna(
        subset="previous_export_id"
    )
    return materialize(
        pairs.withColumn("seen_in", explode(array("previous_export_id", "export_id")))
    )


def _extract_item_versions(pages: DataFrame) -> DataFrame:
    """Return each item occurrence with its non-blank cells in a ``version`` struct that sorts by arrival order."""
    non_blank_fields = map_filter(
        deduplicate_map_keys("fields"), lambda _, value: value != ""
    )
    version = struct(
        "page_id",
        "place",
        coalesce(map_entries(non_blank_fields), array()).alias("cells"),
    )
    seen_in = col("export_id").alias("seen_in")
    return page_items(pages).select(
        *LIST_KEY, seen_in, "item_id", version.alias("version")
    )
