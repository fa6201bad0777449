"""Build the vessel detail: the fleet list enriched with register data, sister role, enrolment type and fee."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    inline,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from fleetroll import layouts
from fleetroll.config import CLASSIC, ReportProfile
from fleetroll.domain.enrolment import (
    rename_to_imo_no,
    build_default_tariff,
    get_sisters_of_enrolled,
    with_enrol_fee,
)
from fleetroll.functions.labels import priority_label, yes_no
from fleetroll.operators.aggregates import count_occurrences, repeat_rows
from fleetroll.operators.columns import select_columns
from fleetroll.operators.groups import assign_sister_roles
from fleetroll.operators.joins import inner_join_all, join_on, left_join, semi_join
from fleetroll.operators.sieve import BloomFilter
from fleetroll.sources.catalog import read_source, read_sources
from fleetroll.sources.csv_files import write_csv
from fleetroll.workspace import materialize

DETAIL_COLUMNS = (
    "manager_name",
    "manager_country",
    "area",
    "client_name",
    "ship_name",
    "ship_type",
    "type_detail",
    "imo_no",
    "class1",
    "class2",
    "gb_owner",
    "gbo_country",
    "lbp",
    "gt",
    "dwt",
    "ship_status",
    "dob",
    "cob",
    "ship_builder",
    "yard_no",
    "built_to_lr_class",
    "note_flag",
    "eco_flag",
    "ssd",
    "glimo",
    "contract_signed_date",
    "status",
    "transfer",
    "enrolled_sister",
    "sister_role",
    "enrol_type",
    "enrol_fee",
)

FLEET_COLUMNS = ("lr_no", "ship_name", "client_name", "status", "contract_signed_date")

_REQUIRED_LAYOUTS = (
    layouts.SHIP_REGISTER,
    layouts.FLEET_LIST.only(*FLEET_COLUMNS),
    layouts.CASE_SUMMARY,
    layouts.COUNTRY_AREAS,
    layouts.MODEL_LIST.only("lr_no"),
    layouts.SHIP_TYPES,
    layouts.FEE_TARIFF,
)


@dataclass(frozen=True)
class DetailSources:
    """The six source tables and the fee tariff used to build the vessel detail."""

    ship_register: DataFrame
    fleet_list: DataFrame
    case_summary: DataFrame
    country_areas: DataFrame
    model_list: DataFrame
    ship_types: DataFrame
    fee_tariff: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, paths: Mapping[str, str], **overrides: DataFrame
    ) -> DetailSources:
        """Read and validate each source not in ``overrides``. Use the default tariff if none is provided."""
        tables = dict(overrides)
        if "fee_tariff" not in paths:
            tables.setdefault("fee_tariff", build_default_tariff(spark))
        layouts_to_read = [
            layout for layout in _REQUIRED_LAYOUTS if layout.name not in tables
        ]
        return cls(**tables, **read_sources(spark, paths, layouts_to_read))


def run(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: str,
    profile: ReportProfile = CLASSIC,
    sister_keys: str | None = None,
) -> DataFrame:
    """Join the fleet sources into the vessel detail and overwrite the CSV folder at the target.

    ``sources`` provides the paths of ship_register, fleet_list, case_summary, country_areas, model_list,
    ship_types and, optionally, fee_tariff. ``sister_keys`` is the path to a list of vessel numbers that
    the corrected profile treats as sisters of enrolled ships.
    """
    sister_keys_df = (
        read_source(spark, sister_keys, layouts.SISTER_KEYS) if sister_keys else None
    )
    detail = materialize(
        vessel_detail(DetailSources.read(spark, sources), profile, sister_keys_df)
    )
    write_csv(detail, target)
    return detail


def vessel_detail(
    sources: DetailSources,
    profile: ReportProfile = CLASSIC,
    sister_keys: DataFrame | None = None,
    vessels: DataFrame | BloomFilter | None = None,
) -> DataFrame:
    """Return detail rows for the vessels in the fleet list, optionally filtered to ``vessels`` by imo_no.

    A ship is included only if it has a register row, a case, a known country and a known type. Duplicate
    join keys in a source multiply its rows. Sister groups are always computed from the full register.

    If ``vessels`` is a Bloom filter, all possible matches are kept and other rows are dropped before any shuffle.
    """
    fleet_df = _filter_by_vessels(
        rename_to_imo_no(select_columns(sources.fleet_list, FLEET_COLUMNS)), vessels
    )
    register_df = _filter_by_vessels(sources.ship_register, vessels)
    if profile.match_flags and sister_keys is None:
        sister_keys = get_sisters_of_enrolled(sources.ship_register, sources.fleet_list)
    facts_df = materialize(
        vessel_facts(sources, sister_keys if profile.match_flags else None, vessels)
    )
    if not profile.match_flags:
        facts_df = facts_df.withColumns(
            {"transfer": lit("N"), "enrolled_sister": lit("Y")}
        )

    # The fleet list is leftmost in the join, so its ship name takes precedence.
    joined_df = inner_join_all(
        [fleet_df, facts_df, join_on(register_df, sources.ship_types, ["type_detail"])],
        ["imo_no"],
    )
    flag_cols = ["transfer", "enrolled_sister"] if profile.match_flags else []
    labelled_df = joined_df.withColumn(
        "enrol_type", priority_label("status", flag_cols, "sister_role")
    )
    with_fees_df = with_enrol_fee(labelled_df, sources.fee_tariff)
    return repeat_rows(
        with_fees_df.select(*DETAIL_COLUMNS, "copies"),
        largest=facts_df.agg(F.max("copies")).first()[0],
    )


def vessel_facts(
    sources: DetailSources,
    sister_keys: DataFrame | None,
    vessels: DataFrame | BloomFilter | None,
) -> DataFrame:
    """Return each vessel's distinct combinations of area, case flags and role, with the join fan-out in ``copies``.

    Duplicates are tracked as counts, which are multiplied instead of fanning out wide rows. The narrow sources are
    unioned and aggregated once. Only distinct labels are collected per vessel, regardless of its row count.
    """
    dfs_by_kind = {
        "cases": sources.case_summary.select("imo_no", "note_flag", "eco_flag"),
        "models": rename_to_imo_no(sources.model_list).select("imo_no"),
        **({} if sister_keys is None else {"sisters": sister_keys.select("imo_no")}),
    }
    union_df = _areas_and_roles(
        sources, _filter_by_vessels(sources.ship_register, vessels)
    )
    for kind, df in dfs_by_kind.items():
        union_df = union_df.unionByName(
            _filter_by_vessels(df, vessels).withColumn("kind", lit(kind)),
            allowMissingColumns=True,
        )

    def collect_label_counts(kind: str, *label_cols: str) -> Column:
        return collect_list(
            when(
                col("kind") == kind,
                struct(*label_cols, col("rows").alias(f"{kind}_rows")),
            )
        )

    # Collect the arrays after the shuffle, since they are larger than the aggregated rows they contain.
    per_vessel_df = (
        count_occurrences(union_df, "rows")
        .repartition("imo_no")
        .groupBy("imo_no")
        .agg(
            collect_label_counts("areas", "area").alias("areas"),
            collect_label_counts("cases", "note_flag", "eco_flag").alias("cases"),
            collect_label_counts("roles", "sister_role").alias("roles"),
            F.max(when(col("kind") == "models", col("rows"))).alias("models_rows"),
            yes_no(bool_or(col("kind") == "sisters")).alias("enrolled_sister"),
        )
    )
    exploded_df = per_vessel_df.select(
        "*", inline("areas"), inline("cases"), inline_outer("roles")
    )
    return exploded_df.select(
        *("imo_no", "area", "note_flag", "eco_flag", "sister_role", "enrolled_sister"),
        yes_no(isnotnull("models_rows")).alias("transfer"),
        expr(
            "areas_rows * cases_rows * coalesce(roles_rows, 1) * coalesce(models_rows, 1) AS copies"
        ),
    )


def _areas_and_roles(sources: DetailSources, register_df: DataFrame) -> DataFrame:
    """Expand each register row in a single scan to one row per area, plus a role row if it has a sister group."""
    ships_df = assign_sister_roles(register_df, "glimo", "dob", sources.ship_register)
    exploded_df = ships_df.withColumn("kind", explode(lit(["areas", "roles"])))
    lookup_df = sources.country_areas.withColumns(
        {"kind": lit("areas"), "is_mapped": lit(True)}
    )
    role = when(col("kind") == "roles", col("sister_role"))
    joined_df = left_join(exploded_df, lookup_df, ["kind", "manager_country"]).where(
        col("is_mapped") | role.isNotNull()
    )
    return joined_df.select("imo_no", "kind", "area", role.alias("sister_role"))


def _filter_by_vessels(
    df: DataFrame, vessels: DataFrame | BloomFilter | None
) -> DataFrame:
    if isinstance(vessels, BloomFilter):
        _, candidates_df = vessels.split(df)
        return candidates_df
    return df if vessels is None else semi_join(df, vessels, ["imo_no"])
