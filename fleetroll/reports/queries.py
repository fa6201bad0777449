"""Entry points that run each report against a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetroll.operators.batching import ensure_parallelism
from fleetroll.plans.single_detail import read_sources_with_last_updated
from fleetroll.reports import (
    estimates,
    funnel,
    market,
    movements,
    pricing,
    sales,
    sisters,
)
from fleetroll.reports.sheet_crosstab import write_crosstab
from fleetroll.sources.catalog import read_table, read_tables, table_paths
from fleetroll.sources.database import get_jdbc_url
from fleetroll.workspace import new_scratch_path


def manager_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manager as a client, class-only customer or new prospect."""
    return sales.manager_cohorts(read_table(spark, data_dir, "office_detail"))


def class_gap_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact count of unenrolled own-class ships with the summary's estimate."""
    return sales.exact_class_gap(read_table(spark, data_dir, "office_detail"))


def client_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each client's own-class ships with an open offer by descending fee."""
    return sales.client_call_list(read_table(spark, data_dir, "office_detail"))


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten new prospects by open fees in each sales area."""
    return sales.top_prospects(read_table(spark, data_dir, "office_detail"))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales metrics by country, by area and overall."""
    return sales.area_rollup(read_table(spark, data_dir, "office_detail"))


def fee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by open fees, with their cumulative share of the total."""
    return sales.fee_concentration(read_table(spark, data_dir, "office_detail"))


def register_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote a fee for each registered ship that is not yet on the fleet list."""
    table_names = (
        "ship_register",
        "fleet_list",
        "model_list",
        "ship_types",
        "fee_tariff",
    )
    return pricing.register_quotes(*read_tables(spark, data_dir, *table_names))


def tariff_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare office quotes with the tariff, using exact and case-insensitive lookups."""
    return pricing.tariff_repricing(
        *read_tables(spark, data_dir, "office_detail", "fee_tariff")
    )


def sister_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered ship's sister group size and role (lead or sister)."""
    return sisters.sister_roles(read_table(spark, data_dir, "ship_register"))


def sister_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unenrolled ships that have an enrolled sister ship."""
    return sisters.sister_upsell(
        *read_tables(spark, data_dir, "ship_register", "fleet_list")
    )


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the register into enrolled, offered and unlisted ships per area and ship type."""
    tables = read_tables(
        spark, data_dir, "ship_register", "fleet_list", "country_areas", "ship_types"
    )
    return market.market_penetration(*tables)


def class_share_by_build_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class society's share by build year, for Japan-built and other ships."""
    return market.class_share_by_build_year(
        read_table(spark, data_dir, "ship_register")
    )


def fleet_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and tonnage-weighted age of each manager's fleet."""
    return market.fleet_age_profile(read_table(spark, data_dir, "ship_register"))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ships, managers and sister groups per country and overall."""
    ship_register = read_table(spark, data_dir, "ship_register")
    return estimates.market_size(
        ship_register, new_scratch_path(spark, "market-sketches")
    )


def approx_tonnage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross tonnage percentiles for each detailed ship type."""
    return estimates.tonnage_quantiles(read_table(spark, data_dir, "ship_register"))


def heavy_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return managers that account for at least 0.5% of the register rows with a manager."""
    return market.heavy_managers(read_table(spark, data_dir, "ship_register"))


def sheet_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market sheet rows per region and domicile, pivoted by ship type and class."""
    return write_crosstab(
        read_table(spark, data_dir, "sheet_rows"),
        new_scratch_path(spark, "sheet-crosstab"),
    )


def contracts_signed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly signed ships per month, filling missing months with zero."""
    return funnel.contracts_signed_by_month(read_table(spark, data_dir, "fleet_list"))


def renewal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships and clients per country and subscription renewal month."""
    return funnel.renewal_calendar(read_table(spark, data_dir, "fleet_list"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses, with the time spent in the source status."""
    return funnel.status_transitions(read_table(spark, data_dir, "fleet_changes"))


def month_end_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled, offered and deleted ships as of each month end."""
    return funnel.month_end_status_counts(read_table(spark, data_dir, "fleet_changes"))


def stale_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers open for more than 90 days, with the manager to contact."""
    return funnel.stale_offers(
        *read_tables(spark, data_dir, "fleet_changes", "ship_register")
    )


def manager_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ships whose manager changed between sheet uploads, as sales leads."""
    return movements.manager_moves(read_table(spark, data_dir, "sheet_rows"))


def open_fee_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down open fee changes from fleet and register updates into new, won, lost, moved and repriced."""
    sources = read_sources_with_last_updated(spark, table_paths(data_dir))
    updates = read_tables(spark, data_dir, "fleet_changes", "landed_files")
    return movements.fee_bridge_after_updates(
        sources, *updates, new_scratch_path(spark, "fee-bridge")
    )
