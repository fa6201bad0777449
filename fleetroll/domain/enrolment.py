"""Shared transformations that derive vessel attributes from the fleet list and lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, map_from_arrays

from fleetroll.config import DEFAULT_TARIFF
from fleetroll.functions.predicates import is_enrolled
from fleetroll.layouts import FEE_TARIFF
from fleetroll.operators.aggregates import distinct_keys
from fleetroll.operators.columns import rename_if_present
from fleetroll.operators.joins import fallback_lookup, join_on, semi_join


def rename_to_imo_no(df: DataFrame) -> DataFrame:
    """Rename ``lr_no``, the vessel number column in the fleet and model lists, to ``imo_no`` if present."""
    return rename_if_present(df, {"lr_no": "imo_no"})


def get_distinct_vessels(df: DataFrame) -> DataFrame:
    """Return the distinct non-null vessel numbers (imo_no)."""
    return distinct_keys(rename_to_imo_no(df), "imo_no", drop_null=True)


def get_enrolled_vessels(fleet: DataFrame) -> DataFrame:
    """Return the vessels (imo_no) with at least one fleet list row that is not in the offer status."""
    return get_distinct_vessels(fleet.where(is_enrolled()))


def listed_vessels(fleet: DataFrame) -> DataFrame:
    """Return one row (imo_no, enrolled) per vessel on the fleet list."""
    valid_df = rename_to_imo_no(fleet).dropna(subset="imo_no")
    return valid_df.groupBy("imo_no").agg(bool_or(is_enrolled()).alias("enrolled"))


def get_sisters_of_enrolled(register: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return the vessels (imo_no) whose sister group contains an enrolled vessel other than themselves."""
    members = register.select("imo_no", "glimo").dropna()
    # The min and max enrolled imo_no are enough to tell whether a group has an enrolled vessel besides a given one.
    enrolled_bounds = (
        semi_join(members, get_enrolled_vessels(fleet), ["imo_no"])
        .groupBy("glimo")
        .agg(F.min("imo_no").alias("least"), F.max("imo_no").alias("greatest"))
    )
    has_enrolled_sister = (col("least") != col("imo_no")) | (
        col("greatest") != col("imo_no")
    )
    return distinct_keys(
        join_on(members, enrolled_bounds, ["glimo"]),
        "imo_no",
        where=has_enrolled_sister,
    )


def deduplicate_ship_types(ship_types: DataFrame) -> DataFrame:
    """Deduplicate the ship type lookup by ``type_detail``, keeping the minimum ``ship_type``."""
    return ship_types.groupBy("type_detail").agg(F.min("ship_type").alias("ship_type"))


def build_default_tariff(spark: SparkSession) -> DataFrame:
    """Build a tariff DataFrame from ``DEFAULT_TARIFF``."""
    prices = map_from_arrays(
        lit(list(DEFAULT_TARIFF)), lit(list(DEFAULT_TARIFF.values()))
    )
    entries = explode(prices.cast("map<string, bigint>")).alias(*FEE_TARIFF.columns)
    return spark.range(1, numPartitions=1).select(entries)


def with_enrol_fee(
    df: DataFrame, tariff: DataFrame, source: str | None = None
) -> DataFrame:
    """Add ``enrol_fee`` by looking up the tariff by enrolment type, then by ship type, defaulting to 0."""
    return fallback_lookup(df, tariff, ["enrol_type", "ship_type"], "enrol_fee", source)
