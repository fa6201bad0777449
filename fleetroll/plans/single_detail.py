"""Build the vessel detail with one row per vessel, so that ships and fees are not double counted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from fleetroll.config import CORRECTED
from fleetroll.layouts import FLEET_LIST
from fleetroll.operators.aggregates import first_per_key, find_duplicate_keys
from fleetroll.operators.sieve import sieve
from fleetroll.operators.voting import commonest_values
from fleetroll.plans.vessel_detail import FLEET_COLUMNS, DetailSources, vessel_detail
from fleetroll.sources.catalog import read_sources
from fleetroll.sources.csv_files import write_csv
from fleetroll.workspace import materialize

_TIE_BREAKERS = ("status", "client_name", "ship_name", "contract_signed_date")


def run(spark: SparkSession, sources: Mapping[str, str], target: str) -> DataFrame:
    """Build the detail with one row per vessel and overwrite the CSV folder at the target.

    ``sources`` is the same as for the vessel detail, but the fleet list must also include ``last_updated``.
    """
    detail = materialize(single_detail(read_sources_with_last_updated(spark, sources)))
    write_csv(detail, target)
    return detail


def read_sources_with_last_updated(
    spark: SparkSession, paths: Mapping[str, str]
) -> DetailSources:
    """Read the vessel detail sources, including the fleet list's ``last_updated`` column."""
    overrides = read_sources(
        spark, paths, [FLEET_LIST.only(*FLEET_COLUMNS, "last_updated")]
    )
    return DetailSources.read(spark, paths, **overrides)


def single_detail(
    sources: DetailSources, lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Deduplicate the sources to one row per key, then build the corrected vessel detail.

    The register, cases and lookups use each column's mode. The fleet list keeps the latest row per vessel.
    Builds that differ only in register and fleet list can reuse ``lookups`` from :func:`deduplicate_lookups`.
    """
    deduplicated_sources = DetailSources(
        ship_register=materialize(commonest_values(sources.ship_register, "imo_no")),
        fleet_list=materialize(_get_latest_per_vessel(sources.fleet_list)),
        fee_tariff=sources.fee_tariff,
        **(lookups or deduplicate_lookups(sources)),
    )
    return vessel_detail(deduplicated_sources, CORRECTED)


def deduplicate_lookups(sources: DetailSources) -> dict[str, DataFrame]:
    """Deduplicate cases, areas, models and ship types to one row per key, and return them by source name."""
    return {
        "case_summary": commonest_values(sources.case_summary, "imo_no"),
        "country_areas": materialize(
            commonest_values(sources.country_areas, "manager_country")
        ),
        "model_list": sources.model_list.select("lr_no").distinct(),
        "ship_types": materialize(commonest_values(sources.ship_types, "type_detail")),
    }


def _get_latest_per_vessel(fleet: DataFrame) -> DataFrame:
    """Return the latest row per vessel, breaking ties by ``_TIE_BREAKERS`` ascending. Nulls always sort last."""
    age = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - col("last_updated")
    sort_key = struct(
        *(
            part
            for value in (age, *map(col, _TIE_BREAKERS))
            for part in (value.isNull(), value)
        )
    )
    keyed_df = fleet.dropna(subset="lr_no")
    unique_df, possible_duplicates_df = sieve(
        keyed_df, materialize(find_duplicate_keys(keyed_df, ["lr_no"])), "lr_no"
    )
    latest_df = first_per_key(
        possible_duplicates_df.select(*FLEET_COLUMNS, sort_key.alias("standing")),
        ["lr_no"],
        ["standing"],
    )
    return unique_df.select(*FLEET_COLUMNS).unionByName(latest_df.drop("standing"))
