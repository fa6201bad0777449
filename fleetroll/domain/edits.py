"""Derive vessel history from fleet list change events, handling duplicates, timestamp ties and out-of-order events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from fleetroll.operators.aggregates import last_per_key
from fleetroll.operators.ordered import RangePartitionedWindow


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each vessel, breaking ties by highest ``change_id``."""
    return last_per_key(
        changes.dropna(subset="lr_no"), ["lr_no"], ["changed_at", "change_id"]
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by vessel and timestamp, keeping the highest ``change_id``."""
    return last_per_key(
        changes.dropna(subset="lr_no"), ["lr_no", "changed_at"], ["change_id"]
    )


def get_state_transitions(changes: DataFrame, state: Column) -> RangePartitionedWindow:
    """Return the transitions of each vessel's non-null ``state``, with the next transition in ``next_stay``."""
    states = deduplicate_changes(
        changes.select("lr_no", "changed_at", "change_id", state.alias("state"))
    )
    window = RangePartitionedWindow.of(
        states.drop("change_id"), ["lr_no"], ["changed_at"]
    )
    transitions = window.previous("left_state", col("state")).where(
        expr("NOT state <=> left_state")
    )
    return transitions.stored().following("next_stay", struct("changed_at", "state"))
