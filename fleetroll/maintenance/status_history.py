"""Contract status history per vessel as validity periods (SCD Type 2), corrected for late-arriving changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fleetroll.domain.edits import deduplicate_changes, get_state_transitions
from fleetroll.functions.predicates import is_deletion
from fleetroll.operators.joins import semi_join
from fleetroll.sources.tables import UpsertTable, ParquetTable


def load_changes(
    fleet_changes: DataFrame, target: str, load_name: str = ""
) -> DataFrame:
    """Merge one batch of changes into the stored status history and return the full history.

    A late-arriving change can split or merge any period, so the periods of the vessels in the batch are
    recomputed from their full change log. Other vessels are unaffected.
    """
    spark = fleet_changes.sparkSession
    change_log = ParquetTable(spark, f"{target}/edits")
    history = UpsertTable(spark, f"{target}/periods", ["lr_no"])
    changes = fleet_changes.dropna(subset="lr_no").select(
        "lr_no", "changed_at", "change_id", "change_kind", "status"
    )
    change_log.append(deduplicate_changes(changes), load_name)
    history.upsert(
        build_status_periods(semi_join(change_log.read(), changes, ["lr_no"])),
        load_name,
        cleared=changes,
    )
    return history.read()


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Return one versioned row per contiguous period in which a vessel was listed with the same status."""
    is_listed = ~is_deletion()
    state = struct(
        is_listed.alias("listed"), when(is_listed, col("status")).alias("status")
    )
    periods = (
        get_state_transitions(changes, state)
        .where(col("state.listed"))
        .numbered("version_no")
    )
    return periods.rows.select(
        "lr_no",
        col("version_no").cast("int"),
        "state.status",
        col("changed_at").alias("valid_from"),
        col("next_stay.changed_at").alias("valid_to"),
        col("next_stay").isNull().alias("is_current"),
    )
