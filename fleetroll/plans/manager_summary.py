"""Aggregate a vessel detail into sales opportunities per manager, country and area.

In column names, ``csi`` means enrolled, ``cse`` means offered, ``lr`` is the seller's own class,
``jcob`` means built in Japan, and ``cpe`` is total fees divided by ship count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import DecimalType

from fleetroll.config import CLASSIC, CLASS_SOCIETIES, MANAGER_KEY, ReportProfile
from fleetroll.functions.labels import cohort, fleet_size_flag
from fleetroll.functions.names import named, normalize_name
from fleetroll.functions.numbers import (
    split_at_cap,
    row_total,
    safe_ratio,
    total,
    zero_int,
)
from fleetroll.functions.predicates import is_japan_built, is_offer, is_own_class
from fleetroll.layouts import OFFICE_DETAIL
from fleetroll.operators.aggregates import drop_null_keys
from fleetroll.operators.crosstab import count_by_value
from fleetroll.operators.ordered import order_report
from fleetroll.sources.catalog import read_source
from fleetroll.sources.csv_files import write_csv
from fleetroll.workspace import materialize

Section = Callable[[ReportProfile], dict[str, Column]]

_REQUIRED_COLUMNS = (*MANAGER_KEY, "ship_type", "class1", "cob", "status", "enrol_fee")
_REQUIRED_LAYOUT = OFFICE_DETAIL.only(*_REQUIRED_COLUMNS).with_types(
    {"enrol_fee": "decimal(38,18)"}
)
_CLASS_COLUMNS = {f"class_{society.lower()}": society for society in CLASS_SOCIETIES}


def fleet_mix(profile: ReportProfile) -> dict[str, Column]:
    """Return ship counts for each configured type and class, and the total across those types."""
    return {
        name: col(name)
        for name in (*_type_columns(profile), *_CLASS_COLUMNS, "fleet_total")
    }


def status_counts(profile: ReportProfile) -> dict[str, Column]:
    """Return the counts of enrolled ships and ships with an offer."""
    return {"csi": col("csi"), "cse": col("cse")}


def class_gap(profile: ReportProfile) -> dict[str, Column]:
    """Return a lower bound on unenrolled own-class ships, with fee metrics based on the enrolled ones."""
    covered, uncovered = split_at_cap(col("own_rows"), col("csi"))
    fees = zero_int(col("own_enrolled_fees"))
    return {
        "csi_lr": covered,
        "not_csi_lr": uncovered,
        "enrol_lr_missing": fees,
        "cpe_lr_missing": safe_ratio(fees, uncovered),
        "jcob_ship_missing": _metric_or_zero(
            col("own_enrolled_rows") > 0, "japan_rows"
        ),
    }


def coverage_flags(profile: ReportProfile) -> dict[str, Column]:
    """Return flags comparing the enrolled and own-class counts with the fleet size."""
    exact = profile.whole_fleet_flags
    fleet_size = col("csi") + col("cse") if exact else col("fleet_total")
    return {
        "all_csi": fleet_size_flag(col("csi"), fleet_size, exact),
        "all_lr": fleet_size_flag(col("own_rows"), fleet_size, exact),
    }


def client_opportunity(profile: ReportProfile) -> dict[str, Column]:
    """Return metrics for open offers on own-class ships, for managers that already have an enrolled ship."""
    is_client = col("cohort") == "client"
    ship_count = _metric_or_zero(is_client, "own_offer_rows")
    fees = _metric_or_zero(is_client, "own_offer_fees")
    return {
        "no_lr_ship": ship_count,
        "enrol_lr_ship": fees,
        "cpe_lr_ship": safe_ratio(fees, ship_count),
        "jcob_lr_ship": _metric_or_zero(is_client, "own_offer_japan_rows"),
    }


def prospect_opportunity(profile: ReportProfile) -> dict[str, Column]:
    """Return offer metrics for managers with no enrolled or own-class ships."""
    is_prospect = col("cohort") == "prospect"
    include_offers = is_prospect & lit(profile.count_prospect_offers)
    ship_count = _metric_or_zero(include_offers, "cse")
    fees = _metric_or_zero(include_offers, "offer_fees")
    return {
        "no_lr_client": ship_count,
        "enrol_lr_client": fees,
        "cpe_lr_client": safe_ratio(fees, ship_count),
        "jcob_lr_client": _metric_or_zero(is_prospect, "japan_rows"),
    }


ALL_SECTIONS = (
    fleet_mix,
    status_counts,
    class_gap,
    coverage_flags,
    client_opportunity,
    prospect_opportunity,
)


def run(
    spark: SparkSession,
    source: str,
    target: str,
    profile: ReportProfile = CLASSIC,
    quarantine: str | None = None,
) -> DataFrame:
    """Summarise a vessel detail per manager and overwrite the CSV folder at the target.

    Fees may have up to 18 decimal places. They are summed exactly, and only the sums are truncated to integers.
    Over-long CSV records and non-numeric fees are logged and recorded under ``quarantine``.
    """
    # Keep the extra columns, since they determine which rows are exact duplicates.
    detail = read_source(
        spark, source, _REQUIRED_LAYOUT, keep_extra=True, quarantine=quarantine
    )
    summary = materialize(manager_summary(detail, profile))
    write_summary(summary, target)
    return summary


def write_summary(summary: DataFrame, target: str) -> None:
    """Write the summary as CSV, sorted ascending by manager, country and area."""
    write_csv(order_report(summary, MANAGER_KEY), target)


def manager_summary(
    detail: DataFrame,
    profile: ReportProfile = CLASSIC,
    sections: Sequence[Section] = ALL_SECTIONS,
) -> DataFrame:
    """Return one row per non-null key with at least one ship type or class, with the columns from ``sections``."""
    # Cohorts are assigned by manager name, so compute them before dropping rows with a null key.
    # Each window partition has one row per country and area, regardless of the manager's fleet size.
    manager_window = Window.partitionBy("manager_name")
    aggregated_df = _aggregate_detail(detail, profile).withColumns(
        {
            "cohort": cohort(
                F.sum("csi").over(manager_window),
                F.sum("own_rows").over(manager_window),
            ),
            "fleet_total": when(col("has_type"), row_total(_type_columns(profile))),
        }
    )
    report_df = drop_null_keys(aggregated_df, MANAGER_KEY).where(
        col("has_type") | col("has_class")
    )
    metrics = [
        metric.alias(name)
        for section in sections
        for name, metric in section(profile).items()
    ]
    return report_df.select(*MANAGER_KEY, *metrics)


def _aggregate_detail(detail: DataFrame, profile: ReportProfile) -> DataFrame:
    """Compute the per-key aggregates for all sections in a single scan of the detail."""
    has_offer = col("offer")
    japan_built = col("japan")
    own_class = is_own_class()
    group_cols = [
        "ship_type",
        "class1",
        is_offer().alias("offer"),
        is_japan_built().alias("japan"),
    ]
    if profile.square_copies:
        row_struct = struct(*map(named, detail.columns))
        group_cols.append(when(own_class & ~is_offer(), row_struct).alias("identity"))
    grouped_df = detail.groupBy(*MANAGER_KEY, *group_cols).agg(
        count("*").alias("rows"), F.sum("enrol_fee").alias("fees")
    )

    row_count, fees = col("rows"), col("fees")
    return grouped_df.groupBy(*MANAGER_KEY).agg(
        *count_by_value("ship_type", _type_columns(profile), row_count),
        *count_by_value("class1", _CLASS_COLUMNS, row_count),
        (count("ship_type") > 0).alias("has_type"),
        (count("class1") > 0).alias("has_class"),
        total(row_count, ~has_offer).alias("csi"),
        total(row_count, has_offer).alias("cse"),
        total(fees, has_offer).alias("offer_fees"),
        total(row_count, japan_built).alias("japan_rows"),
        total(row_count, own_class).alias("own_rows"),
        total(row_count, own_class & ~has_offer).alias("own_enrolled_rows"),
        total(
            _fees_weighted_by_row_count(grouped_df) if profile.square_copies else fees,
            own_class & ~has_offer,
        ).alias("own_enrolled_fees"),
        total(row_count, own_class & has_offer).alias("own_offer_rows"),
        total(fees, own_class & has_offer).alias("own_offer_fees"),
        total(row_count, own_class & has_offer & japan_built).alias(
            "own_offer_japan_rows"
        ),
    )


def _fees_weighted_by_row_count(grouped_df: DataFrame) -> Column:
    """Multiply fees by the row count.

    Spark rounds products of high-precision decimals, so the integer and fractional parts are multiplied separately.
    """
    fees, row_count = col("fees"), col("rows")
    if not isinstance(grouped_df.schema["fees"].dataType, DecimalType):
        return fees * row_count
    fractional_product = (fees % 1).cast("decimal(18,18)") * row_count.cast(
        "decimal(18,0)"
    )
    return (fees.cast("bigint") * row_count).cast("decimal(19,0)") + fractional_product


def _type_columns(profile: ReportProfile) -> dict[str, str]:
    return {
        f"type_{normalize_name(ship_type)}": ship_type
        for ship_type in profile.ship_types
    }


def _metric_or_zero(condition: Column, metric: str) -> Column:
    return zero_int(when(condition, col(metric)))
