"""Changes between snapshots: vessel manager changes and the open fee bridge."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lag,
    lit,
    lower,
    struct,
    when,
)

from fleetroll.config import MANAGER_KEY
from fleetroll.domain.enrolment import get_distinct_vessels
from fleetroll.domain.sheet import clean_vessel_rows
from fleetroll.functions.numbers import total
from fleetroll.functions.predicates import is_offer
from fleetroll.maintenance.fleet import merge_fleet_list
from fleetroll.maintenance.register import refresh_register
from fleetroll.operators.aggregates import last_per_key
from fleetroll.operators.joins import join_on
from fleetroll.plans.single_detail import deduplicate_lookups, single_detail
from fleetroll.plans.vessel_detail import DetailSources
from fleetroll.workspace import materialize

_MOVE_DETAIL_COLUMNS = ("ship_name", "tech_manager_domicile", "lr_region", "row_id")
# Register columns that determine a vessel's inclusion in the detail, its grouping key and its fee.
_FEE_INPUT_COLUMNS = (
    "imo_no",
    "manager_name",
    "manager_country",
    "type_detail",
    "glimo",
    "dob",
)


def manager_moves(sheet_rows: DataFrame) -> DataFrame:
    """Return a row for each upload in which a vessel's manager differs from its previous non-blank manager.

    Each upload is deduplicated to the last row per vessel. The comparison ignores case and normalizes whitespace.
    """
    cleaned = clean_vessel_rows(
        sheet_rows.select(
            "imo_no", "uploaded_on", "technical_manager", *_MOVE_DETAIL_COLUMNS
        )
    )
    per_upload = last_per_key(
        cleaned.where(col("technical_manager") != ""),
        ["imo_no", "uploaded_on"],
        ["row_id"],
    )
    # Each window partition has one row per upload, however many duplicates the sheet contains.
    window = Window.partitionBy("imo_no").orderBy("uploaded_on")
    with_previous = per_upload.select(
        "imo_no",
        "uploaded_on",
        lag("uploaded_on").over(window).alias("previous_uploaded_on"),
        lag("technical_manager").over(window).alias("previous_manager"),
        col("technical_manager").alias("new_manager"),
        *_MOVE_DETAIL_COLUMNS,
    )
    return with_previous.where(lower("previous_manager") != lower("new_manager"))


def fee_bridge_after_updates(
    sources: DetailSources,
    fleet_changes: DataFrame,
    landed_files: DataFrame,
    target: str,
) -> DataFrame:
    """Apply fleet changes and register deliveries, write both tables under ``target`` and return the fee bridge."""
    register = refresh_register(
        sources.ship_register, landed_files, f"{target}/register"
    )
    updated = replace(
        sources,
        ship_register=register.select(*sources.ship_register.columns),
        fleet_list=merge_fleet_list(
            sources.fleet_list, fleet_changes, f"{target}/fleet"
        ),
    )
    return open_fee_bridge(
        *_build_offer_details(
            _mask_unused_columns(sources), _mask_unused_columns(updated)
        )
    )


def _build_offer_details(
    before: DetailSources, after: DetailSources
) -> list[DataFrame]:
    """Build both details for vessels with an offer in either snapshot. Only the register and fleet list may differ.

    Other vessels cannot affect the bridge: it only sums offer fees, and an offer is priced by its status
    or ship type, independently of its sister ships.
    """
    old_offers, new_offers = (
        sources.fleet_list.where(is_offer()).select("lr_no")
        for sources in (before, after)
    )
    offered_vessels = materialize(get_distinct_vessels(old_offers.union(new_offers)))

    def filter_to_offered(df: DataFrame) -> DataFrame:
        return materialize(join_on(df, offered_vessels, ["imo_no"], "left_semi"))

    lookups = deduplicate_lookups(
        replace(before, case_summary=filter_to_offered(before.case_summary))
    )
    lookups["case_summary"] = materialize(lookups["case_summary"])
    return [
        single_detail(
            replace(sources, ship_register=filter_to_offered(sources.ship_register)),
            lookups,
        )
        for sources in (before, after)
    ]


def _mask_unused_columns(sources: DetailSources) -> DetailSources:
    """Null out register columns the bridge does not read, as Spark cannot prune them from a materialized step."""
    register = sources.ship_register
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in register.dtypes
        if name not in _FEE_INPUT_COLUMNS
    }
    return replace(sources, ship_register=register.withColumns(null_columns))


def open_fee_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reconcile open offer fees between two vessel detail snapshots, per manager, country and area.

    Both inputs must have one row per vessel. Key comparison is null-safe. The closing fee equals the opening fee
    plus new, moved-in and repriced fees, minus won, lost and moved-out fees.
    """
    state = struct(
        struct(*MANAGER_KEY).alias("line"),
        is_offer().alias("open"),
        col("enrol_fee").alias("fee"),
    )
    before = before.select("imo_no", state.alias("old"))
    after = after.select("imo_no", state.alias("new"))
    joined = before.join(after, "imo_no", "full")
    old = col("old")
    new = col("new")
    open_keys = array_compact(
        array(*(when(snapshot["open"], snapshot["line"]) for snapshot in (old, new)))
    )

    def is_open_in_group(snapshot: Column) -> Column:
        return (
            snapshot.isNotNull()
            & snapshot["open"]
            & snapshot["line"].eqNullSafe(col("line"))
        )

    in_opening = is_open_in_group(old)
    in_closing = is_open_in_group(new)
    exploded = joined.withColumn("line", explode(array_distinct(open_keys)))
    return exploded.groupBy(*(f"line.{key}" for key in MANAGER_KEY)).agg(
        total(old["fee"], in_opening).alias("opening_fee"),
        total(new["fee"], old.isNull() | ~old["open"]).alias("new_fee"),
        total(new["fee"], old["open"] & ~in_opening).alias("moved_in_fee"),
        total(new["fee"] - old["fee"], in_opening & in_closing).alias("repriced_fee"),
        total(old["fee"], ~new["open"]).alias("won_fee"),
        total(old["fee"], new.isNull()).alias("lost_fee"),
        total(old["fee"], new["open"] & ~in_closing).alias("moved_out_fee"),
        total(new["fee"], in_closing).alias("closing_fee"),
    )
