"""Streaming tables built from fleet list change events, which may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from fleetroll.domain.enrolment import deduplicate_ship_types, with_enrol_fee
from fleetroll.functions.dates import hours_interval
from fleetroll.functions.labels import priority_label
from fleetroll.functions.predicates import equals, is_deletion, is_offer
from fleetroll.operators.joins import join_on, left_join, semi_join
from fleetroll.operators.ordered import RangePartitionedWindow
from fleetroll.sources.tables import UpsertTable, ParquetTable
from fleetroll.streaming.runtime import consume_batches
from fleetroll.workspace import materialize

ALLOWED_LATENESS_HOURS = 7 * 24
ACCEPTANCE_HOURS = 90 * 24


def track_fleet_status(
    fleet_changes: DataFrame, target: str, every: str | None = None
) -> UpsertTable:
    """Maintain the current contract status of each listed vessel.

    The streaming state holds the latest change per vessel. Deletions remain in state as tombstones,
    so an older change that arrives late cannot restore a deleted vessel.
    """
    status_table = UpsertTable(
        fleet_changes.sparkSession, f"{target}/status", ["lr_no"]
    )
    change = struct("changed_at", "change_id", "change_kind", "status", "client_name")
    latest_df = (
        fleet_changes.dropna(subset="lr_no")
        .groupBy("lr_no")
        .agg(F.max(change).alias("edit"))
    )

    def upsert_status(batch_df: DataFrame, load_id: str) -> None:
        contract_state = (
            when(is_offer(), "cse").otherwise("csi").alias("contract_state")
        )
        active_df = batch_df.where(~is_deletion()).select(
            "lr_no", "change_id", "status", "client_name", "changed_at", contract_state
        )
        status_table.upsert(active_df, load_id, cleared=batch_df.where(is_deletion()))

    consume_batches(latest_df.select("lr_no", "edit.*"), target, upsert_status, every)
    return status_table


def count_daily_changes(
    fleet_changes: DataFrame, target: str, every: str | None = None
) -> UpsertTable:
    """Count offers, enrolment edits and deletions per day, quarantining changes more than a week late.

    Distinct vessel counts are not additive across batches, so the days affected by a batch are
    recomputed from a change log.
    """
    spark = fleet_changes.sparkSession
    change_log = ParquetTable(spark, f"{target}/edits")
    late_table = UpsertTable(spark, f"{target}/too_late", ["change_id"])
    daily_table = UpsertTable(spark, f"{target}/days", ["change_day"])

    def update_daily_counts(batch_df: DataFrame, load_id: str) -> None:
        late_table.upsert(batch_df.where(_is_too_late()).distinct(), load_id)
        change_day = to_date("changed_at").alias("change_day")
        on_time_df = batch_df.where(~_is_too_late()).select(
            change_day, "change_id", "lr_no", "change_kind", "status"
        )
        change_log.append(on_time_df.distinct(), load_id)
        # The lower bound lets the scan skip all but the last week's files.
        recent_df = change_log.read().where(
            col("change_day") >= on_time_df.agg(F.min("change_day")).scalar()
        )
        daily_table.upsert(
            _daily_counts(semi_join(recent_df, on_time_df, ["change_day"]).distinct()),
            load_id,
        )

    consume_batches(fleet_changes, target, update_daily_counts, every)
    return daily_table


def price_changes(
    fleet_changes: DataFrame,
    ship_register: DataFrame,
    ship_types: DataFrame,
    model_list: DataFrame,
    fee_tariff: DataFrame,
    target: str,
    every: str | None = None,
) -> UpsertTable:
    """Enrich non-delete changes with ship type, enrolment type and fee, using the register as of job start."""
    priced_table = UpsertTable(
        fleet_changes.sparkSession, f"{target}/priced", ["change_id"]
    )
    vessel_lookup_df = materialize(_vessel_facts(ship_register, ship_types, model_list))

    def price_batch(batch_df: DataFrame, load_id: str) -> None:
        enriched_df = left_join(
            batch_df.distinct(), vessel_lookup_df, ["lr_no"]
        ).select(
            "change_id",
            "lr_no",
            "changed_at",
            equals("registered", True).alias("registered"),
            "ship_type",
            priority_label("status", ["transfer"], lit(None)).alias("enrol_type"),
        )
        priced_table.upsert(with_enrol_fee(enriched_df, fee_tariff), load_id)

    upserts_df = fleet_changes.where(~is_deletion()).select(
        "change_id", "lr_no", "changed_at", "status"
    )
    consume_batches(upserts_df, target, price_batch, every)
    return priced_table


def match_offers(
    fleet_changes: DataFrame, target: str, every: str | None = None
) -> UpsertTable:
    """Match each offer to the vessel's first enrolment in the following 90 days, if any.

    Offers are written immediately and updated when an enrolment arrives. A stream-stream join would
    delay unmatched offers and pair every offer with every enrolment for a frequently updated vessel.
    """
    spark = fleet_changes.sparkSession
    change_log = ParquetTable(spark, f"{target}/edits")
    outcomes_table = UpsertTable(spark, f"{target}/outcomes", ["offer_id"])
    changed_at = col("changed_at")
    acceptance_period = hours_interval(ACCEPTANCE_HOURS)

    def update_outcomes(batch_df: DataFrame, load_id: str) -> None:
        change_log.append(batch_df.distinct(), load_id)
        # The batch can affect offers from ``since`` to ``until``, which can match up to one acceptance period later.
        bounds_df = batch_df.groupBy("lr_no").agg(
            (F.min(changed_at) - acceptance_period).alias("since"),
            F.max(changed_at).alias("until"),
        )
        recent_df = change_log.read().where(
            changed_at >= batch_df.agg(F.min(changed_at) - acceptance_period).scalar()
        )
        in_range_df = join_on(recent_df, bounds_df, ["lr_no"]).where(
            changed_at.between(col("since"), col("until") + acceptance_period)
        )
        outcomes_table.upsert(_offer_outcomes(in_range_df.distinct()), load_id)

    changes_df = fleet_changes.where(
        isnotnull("lr_no") & ~is_deletion() & ~_is_too_late()
    )
    consume_batches(
        changes_df.select(
            "lr_no", "changed_at", "change_id", is_offer().alias("offer")
        ),
        target,
        update_outcomes,
        every,
    )
    return outcomes_table


def _is_too_late() -> Column:
    return col("received_at") > col("changed_at") + hours_interval(
        ALLOWED_LATENESS_HOURS
    )


def _daily_counts(changes_df: DataFrame) -> DataFrame:
    return changes_df.groupBy("change_day").agg(
        count_if(~is_deletion() & is_offer()).alias("offer_edits"),
        count_if(~is_deletion() & ~is_offer()).alias("enrolled_edits"),
        count_if(is_deletion()).alias("deletions"),
        count_distinct("lr_no").alias("vessels"),
    )


def _vessel_facts(
    register_df: DataFrame, ship_types: DataFrame, models_df: DataFrame
) -> DataFrame:
    enriched_df = left_join(
        register_df, deduplicate_ship_types(ship_types), ["type_detail"]
    )
    attributes_df = enriched_df.selectExpr(
        "imo_no AS lr_no", "true AS registered", "ship_type"
    ).unionByName(
        models_df.selectExpr("lr_no", "'Y' AS transfer"), allowMissingColumns=True
    )
    return (
        attributes_df.dropna(subset="lr_no")
        .groupBy("lr_no")
        .agg(*(F.min(name).alias(name) for name in attributes_df.columns[1:]))
    )


def _offer_outcomes(changes_df: DataFrame) -> DataFrame:
    # Enrolments sort before offers on timestamp ties, so an offer only matches a strictly later enrolment.
    window = RangePartitionedWindow.of(
        changes_df, ["lr_no"], ["changed_at", "offer", "change_id"]
    )
    with_next_enrolment_df = window.following(
        "answer", when(~col("offer"), struct("change_id", "changed_at"))
    ).rows
    is_accepted = col("answer.changed_at") <= col("changed_at") + hours_interval(
        ACCEPTANCE_HOURS
    )
    return with_next_enrolment_df.where("offer AND changed_at <= until").select(
        col("change_id").alias("offer_id"),
        "lr_no",
        col("changed_at").alias("sent_at"),
        when(is_accepted, col("answer.change_id")).alias("accepted_id"),
        when(is_accepted, col("answer.changed_at")).alias("accepted_at"),
    )
