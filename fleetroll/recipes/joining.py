"""Recipes for the joins and set operations."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.config import MANAGER_KEY, SHEET_KEY
from fleetroll.domain.enrolment import rename_to_imo_no, get_sisters_of_enrolled
from fleetroll.functions.predicates import is_enrolled, is_offer, is_own_class
from fleetroll.operators import crosstab, joins
from fleetroll.operators.aggregates import distinct_keys, group_count, group_sum
from fleetroll.sources.catalog import read_table, read_tables


def resolve_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed ships to their manager. Both tables have ``ship_name``; the fleet list's column is kept."""
    fleet, register = read_tables(spark, data_dir, "fleet_list", "ship_register")
    listed = rename_to_imo_no(fleet).select("imo_no", "ship_name", "status")
    return joins.join_on(
        listed, register.select("imo_no", "ship_name", "manager_name"), ["imo_no"]
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each registered ship's sales area and reporting type, dropping ships unmatched in either lookup."""
    register, areas, ship_types = read_tables(
        spark, data_dir, "ship_register", "country_areas", "ship_types"
    )
    ships = register.select("imo_no", "manager_country", "type_detail")
    return joins.join_on(
        joins.join_on(ships, areas, ["manager_country"]), ship_types, ["type_detail"]
    )


def entity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fleet list, the register and the cases on vessel number."""
    tables = read_tables(spark, data_dir, "fleet_list", "ship_register", "case_summary")
    ships = joins.inner_join_all(
        [rename_to_imo_no(table) for table in tables], ["imo_no"]
    )
    return ships.select(
        "imo_no",
        "ship_name",
        "status",
        "manager_name",
        "class1",
        "note_flag",
        "eco_flag",
    )


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join registered ships to their computer models."""
    register, models = read_tables(spark, data_dir, "ship_register", "model_list")
    return joins.left_join(
        register.select("imo_no", "ship_name"),
        _drop_null_vessel_numbers(models),
        ["imo_no"],
    )


def match_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join registered ships to their computer models, flagging matched rows as transfers."""
    register, models = read_tables(spark, data_dir, "ship_register", "model_list")
    return joins.left_join_with_match_flag(
        register.select("imo_no", "ship_name"),
        _drop_null_vessel_numbers(models),
        ["imo_no"],
        "transfer",
    )


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each fleet list row for which another ship in the same sister group is enrolled."""
    fleet, register = read_tables(spark, data_dir, "fleet_list", "ship_register")
    listed = rename_to_imo_no(fleet).select("imo_no", "ship_name", "status")
    return joins.with_membership_flag(
        listed, get_sisters_of_enrolled(register, fleet), ["imo_no"], "enrolled_sister"
    )


def outer_join_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join each sheet manager's ship counts by type and by class, suffixing shared columns like ``Other``."""
    sheet = read_table(spark, data_dir, "sheet_rows")
    type_counts = crosstab.crosstab_dynamic(sheet, SHEET_KEY, "ship_type_profile_main")
    class_counts = crosstab.crosstab_dynamic(sheet, SHEET_KEY, "classgroup")
    return crosstab.outer_join_crosstabs(
        type_counts, class_counts, SHEET_KEY, ("_ship", "_class")
    )


def attach_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report row's ship count to its total open offer fees, defaulting to 0."""
    detail = read_table(spark, data_dir, "office_detail")
    open_fees = group_sum(
        detail.where(is_offer()), MANAGER_KEY, "enrol_fee", "open_fee"
    )
    return joins.attach_measure(
        group_count(detail, MANAGER_KEY, "ship_rows"), open_fees, MANAGER_KEY, default=0
    )


def natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows that are both own-class and enrolled, with the number of matching row pairs."""
    detail = read_table(spark, data_dir, "office_detail")
    return joins.natural_join(
        detail.where(is_own_class()), detail.where(is_enrolled()), "joined_rows"
    )


def expand_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each report row to one row per own-class ship, adding the ship's country of build."""
    detail = read_table(spark, data_dir, "office_detail")
    report = group_count(detail, MANAGER_KEY, "ship_rows")
    return joins.expand_to_detail(
        report, detail.where(is_own_class()), MANAGER_KEY, ["imo_no", "cob"]
    )


def semi_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ships for each manager, country and area that has an enrolled own-class ship."""
    detail = read_table(spark, data_dir, "office_detail")
    return joins.semi_join(
        detail, detail.where(is_own_class() & is_enrolled()), MANAGER_KEY
    )


def semi_join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ships of managers with at least one enrolled ship, regardless of country."""
    detail = read_table(spark, data_dir, "office_detail")
    clients = distinct_keys(detail, "manager_name", where=is_enrolled(), drop_null=True)
    return joins.semi_join(detail, clients, ["manager_name"])


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects: managers with neither an enrolled ship nor an own-class ship."""
    detail = read_table(spark, data_dir, "office_detail")
    clients = (
        distinct_keys(detail, "manager_name", where=predicate)
        for predicate in (is_enrolled(), is_own_class())
    )
    return joins.key_difference(distinct_keys(detail, "manager_name"), *clients)


def fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each detail row's tariff fee by status, falling back to ship type and then to 0."""
    detail, tariff = read_tables(spark, data_dir, "office_detail", "fee_tariff")
    ships = detail.select("imo_no", "status", "ship_type")
    return joins.fallback_lookup(ships, tariff, ["status", "ship_type"], "tariff_fee")


def _drop_null_vessel_numbers(models: DataFrame) -> DataFrame:
    """Drop models with a null join key. They match no ship and would skew a left join by shuffling to one task."""
    return rename_to_imo_no(models).dropna(subset="imo_no")
