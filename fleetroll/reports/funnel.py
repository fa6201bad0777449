"""Enrolment funnel reports: signings, renewals, status transitions and stale offers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from fleetroll.domain.edits import deduplicate_changes, get_state_transitions
from fleetroll.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_month,
    seconds_between,
    typed_date,
    parse_month,
)
from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.numbers import total
from fleetroll.functions.predicates import equals, is_deletion, is_enrolled, is_offer
from fleetroll.functions.text import blank_to_null, normalize_label
from fleetroll.operators.aggregates import group_count
from fleetroll.operators.joins import join_on, left_join
from fleetroll.operators.ordered import exact_order_statistics
from fleetroll.workspace import materialize


def contracts_signed_by_month(fleet: DataFrame) -> DataFrame:
    """Count newly signed vessels per month, with running and trailing 12-month totals. Gaps are zero-filled."""
    first_signed = F.min(typed_date("contract_signed_date"))
    vessels = (
        fleet.dropna(subset="lr_no")
        .groupBy("lr_no")
        .agg(truncate_to_month(first_signed).alias("month_start"))
    )
    monthly_counts = _fill_missing_months(
        group_count(vessels, ["month_start"], "signed_vessels"), ["signed_vessels"]
    )
    return monthly_counts.withColumns(
        {
            "running_total": F.sum("signed_vessels").over(_month_window()),
            "trailing_year": F.sum("signed_vessels").over(
                _month_window().rowsBetween(-11, Window.currentRow)
            ),
        }
    )


def renewal_calendar(fleet: DataFrame) -> DataFrame:
    """Count distinct enrolled vessels and clients per country and subscription renewal month."""
    return (
        fleet.where(isnotnull("lr_no") & is_enrolled())
        .groupBy("country", parse_month("annual_sub_month").alias("renewal_month"))
        .agg(
            count_distinct("lr_no").alias("vessels"),
            count_distinct(normalize_label("client_name")).alias("client_count"),
        )
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between each pair of states, with the mean and median days spent in the source state."""
    state = when(is_deletion(), "(deleted)").otherwise(
        coalesce(blank_to_null("status"), lit("(none)"))
    )
    closed_states = get_state_transitions(changes, state).rows.dropna(
        subset="next_stay"
    )
    days_in_state = (
        seconds_between(col("changed_at"), col("next_stay.changed_at")).cast("double")
        / SECONDS_PER_DAY
    )
    keys = ["from_state", "to_state"]
    transitions = materialize(
        closed_states.select("lr_no", "state", "next_stay.state", days_in_state).toDF(
            "lr_no", *keys, "days"
        )
    )

    metrics = transitions.groupBy(*keys).agg(
        count("*").alias("moves"),
        count_distinct("lr_no").alias("vessels"),
        avg("days").alias("mean_days"),
    )
    median_bounds = exact_order_statistics(
        transitions,
        keys,
        "days",
        {"lower": lambda n: n / 2, "upper": lambda n: (n + 1) / 2},
    )
    outgoing_counts = group_count(transitions, ["from_state"], "departures")
    return join_on(
        join_on(metrics, median_bounds, keys), outgoing_counts, ["from_state"]
    ).select(
        *metrics.columns,
        ((col("lower") + col("upper")) / 2).alias("median_days"),
        (col("moves") / col("departures")).alias("move_share"),
    )


def month_end_status_counts(changes: DataFrame) -> DataFrame:
    """Count vessels per state at each month end, plus the enrolled count based only on changes received by then.

    Uses a running sum of monthly net changes per state, which avoids exploding each vessel into a row per month.
    """
    valid_changes = changes.dropna(subset="lr_no")

    def sum_net_change(state: str, as_known: bool = False) -> Column:
        delta = equals("state", state).cast("int") - equals("left_state", state).cast(
            "int"
        )
        return total(delta, equals("as_known", as_known))

    metrics = {state: sum_net_change(state) for state in ("csi", "cse", "deleted")}
    metrics["csi_as_known"] = sum_net_change("csi", as_known=True)
    monthly_deltas = (
        _monthly_states(valid_changes)
        .groupBy("month_start")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where(
            col("month_start")
            <= valid_changes.agg(truncate_to_month(F.max("changed_at"))).scalar()
        )
    )
    return _fill_missing_months(monthly_deltas, list(metrics)).withColumns(
        {name: F.sum(name).over(_month_window()) for name in metrics}
    )


def stale_offers(
    changes: DataFrame, register: DataFrame, max_days_open: int = 90
) -> DataFrame:
    """Return vessels whose offer has been open for more than ``max_days_open`` days as of the latest change."""
    offered = (is_offer() & ~is_deletion()).alias("offered")
    deduplicated = deduplicate_changes(
        changes.select("lr_no", "changed_at", "change_id", "client_name", offered)
    )
    last_non_offers = (
        deduplicated.where("NOT offered")
        .groupBy("lr_no")
        .agg(F.max("changed_at").alias("last_break"))
    )
    after_last_non_offer = isnull("last_break") | (
        col("changed_at") > col("last_break")
    )
    open_offer_changes = left_join(
        deduplicated.where("offered"), last_non_offers, ["lr_no"]
    ).where(after_last_non_offer)
    offers = open_offer_changes.groupBy("lr_no").agg(
        max_by("client_name", "changed_at").alias("client_name"),
        F.min("changed_at").alias("sent_at"),
        (count("*") - 1).alias("reminders"),
    )
    seconds_open = seconds_between(
        col("sent_at"), changes.agg(F.max("changed_at")).scalar()
    )
    days_open = call_function("div", seconds_open, lit(SECONDS_PER_DAY)).cast("int")
    stale = offers.withColumn("days_open", days_open).where(
        col("days_open") > max_days_open
    )
    managers = register.groupBy(col("imo_no").alias("lr_no")).agg(
        F.min("manager_name").alias("manager_name")
    )
    with_managers = left_join(stale, managers, ["lr_no"])
    return with_managers.select(
        "lr_no", "client_name", "manager_name", "sent_at", "days_open", "reminders"
    )


def _monthly_states(changes: DataFrame) -> DataFrame:
    """Return each vessel's ``state`` and previous state (``left_state``) per month with changes, on two timelines.

    The event-time timeline uses ``changed_at``; the ``as_known`` one uses the later of that and ``received_at``.
    """
    changed_month = truncate_to_month("changed_at")
    received_month = truncate_to_month("received_at")
    effective_months = create_map(
        lit(False), changed_month, lit(True), greatest(changed_month, received_month)
    )
    state = first_matching_label(
        {"deleted": is_deletion(), "cse": is_offer()}, "csi"
    ).alias("state")
    latest_per_month = (
        changes.select("*", explode(effective_months).alias("as_known", "month_start"))
        .groupBy("lr_no", "as_known", "month_start")
        .agg(F.max(struct("changed_at", "change_id", state)).alias("edit"))
    )
    # Each window partition has at most one row per month, however many changes the vessel has.
    window = Window.partitionBy("lr_no", "as_known").orderBy("month_start")
    states = latest_per_month.withColumn("state", F.max("edit").over(window)["state"])
    return states.withColumn("left_state", lag("state").over(window))


def _month_window() -> WindowSpec:
    """Return an unpartitioned window ordered by month. The input has one row per month, so it fits in one task."""
    return Window.orderBy("month_start")


def _fill_missing_months(df: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
    """Fill gaps in a monthly series, setting ``metric_columns`` to zero in the added rows."""
    range_end = coalesce(
        add_months(lead("month_start").over(_month_window()), -1), "month_start"
    )
    month_ranges = df.withColumn("until", range_end)
    filled = month_ranges.withColumn(
        "month", explode(sequence("month_start", "until", expr("INTERVAL 1 MONTH")))
    )
    is_original = col("month") == col("month_start")
    values = (
        when(is_original, col(name)).otherwise(0).alias(name) for name in metric_columns
    )
    return filled.select(col("month").alias("month_start"), *values)
