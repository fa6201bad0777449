"""Apply change records to the stored fleet list and the vessel detail derived from it."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from fleetroll.domain.edits import get_latest_changes
from fleetroll.domain.enrolment import get_distinct_vessels
from fleetroll.functions.predicates import is_deletion
from fleetroll.layouts import FLEET_CHANGES, FLEET_LIST
from fleetroll.operators.joins import anti_join, left_join, semi_join
from fleetroll.plans.vessel_detail import FLEET_COLUMNS, DetailSources, vessel_detail
from fleetroll.sources.catalog import read_sources
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.sources.tables import UpsertTable, overwrite_table
from fleetroll.workspace import materialize


def merge_fleet_list(
    fleet_list: DataFrame, fleet_changes: DataFrame, target: str
) -> DataFrame:
    """Apply the changes from this run and earlier runs to the fleet list and write the result.

    The latest change per vessel is persisted across runs. Deletions are kept as tombstones, so a stale
    change in a later run cannot restore a deleted vessel.
    """
    return overwrite_table(
        apply_changes(fleet_list, _upsert_latest_changes(fleet_changes, target)),
        f"{target}/fleet_list",
    )


def apply_changes(fleet: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply one change per vessel to the fleet list. Rows at least as recent as their change are left unchanged."""
    values = struct("status", "client_name", col("changed_at").alias("last_updated"))
    changes = latest_changes.select(
        "lr_no", is_deletion().alias("deletes"), values.alias("edit")
    )

    change = col("edit")
    last_updated = col("last_updated")
    is_newer = change.isNotNull() & (
        last_updated.isNull() | (last_updated < change["last_updated"])
    )
    update_columns = changes.schema["edit"].dataType.names
    retained = left_join(fleet, changes, ["lr_no"]).where(~(is_newer & col("deletes")))
    updated = retained.withColumns(
        {
            name: when(is_newer, change[name]).otherwise(col(name))
            for name in update_columns
        }
    )
    inserted = anti_join(changes.where("NOT deletes"), fleet, ["lr_no"]).select(
        "lr_no", "edit.*"
    )
    return updated.select(*fleet.columns).unionByName(
        inserted, allowMissingColumns=True
    )


def refresh_detail(
    spark: SparkSession, sources: Mapping[str, str], target: str
) -> DataFrame:
    """Incrementally refresh the stored vessel detail, rebuilding only the vessels with fleet changes.

    ``sources`` must include the vessel detail's sources and ``fleet_changes``. The first run writes the full
    detail. The classic rules apply, under which no vessel's rows depend on another vessel's status.
    """
    fleet, changes = read_sources(spark, sources, [FLEET_LIST, FLEET_CHANGES]).values()
    inputs = DetailSources.read(spark, sources, fleet_list=fleet)
    detail_table = UpsertTable(spark, f"{target}/detail", ["imo_no"])
    if not detail_table.exists():
        detail_table.upsert(vessel_detail(inputs))

    changed_vessels = materialize(get_distinct_vessels(changes))
    changed_keys = changed_vessels.toDF("lr_no")
    latest_changes = materialize(
        semi_join(_upsert_latest_changes(changes, target), changed_keys, ["lr_no"])
    )
    merged = materialize(
        apply_changes(semi_join(fleet, changed_keys, ["lr_no"]), latest_changes).select(
            *FLEET_COLUMNS
        )
    )
    detail_table.upsert(
        vessel_detail(replace(inputs, fleet_list=merged), vessels=changed_vessels),
        cleared=changed_vessels,
    )
    return detail_table.read()


def _upsert_latest_changes(changes: DataFrame, target: str) -> DataFrame:
    """Upsert the latest change for each vessel in ``changes`` and return the latest per vessel across all runs."""
    null_key_rows = changes.where(col("lr_no").isNull())
    write_quarantine(
        null_key_rows.withColumn("reason", lit("vessel_number_missing")),
        f"{target}/quarantine",
    )
    table = UpsertTable(changes.sparkSession, f"{target}/newest_edits", ["lr_no"])
    table.upsert(
        get_latest_changes(
            semi_join(table.read_or_empty(changes), changes, ["lr_no"]).unionByName(
                changes
            )
        )
    )
    return table.read()
