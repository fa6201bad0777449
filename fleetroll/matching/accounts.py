"""Graph analysis of managers linked by shared owners and sister ships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trim, when

from fleetroll.config import UNDISCLOSED_OWNER
from fleetroll.domain.enrolment import get_enrolled_vessels
from fleetroll.operators.graphs import (
    connected_components,
    build_star_edges,
    find_nearest_origin,
)
from fleetroll.operators.joins import inner_join_all, join_on, left_join, semi_join
from fleetroll.workspace import materialize


def known_owner() -> Column:
    """Return the trimmed group owner, or null if it is missing or undisclosed."""
    owner = trim("gb_owner")
    return when(~owner.isin("", UNDISCLOSED_OWNER), owner)


def group_managers_by_owner(register: DataFrame) -> DataFrame:
    """Assign each manager to a sales account: a connected component of managers linked by shared owners."""
    ships = register.dropna(subset="manager_name").select(
        "manager_name", "imo_no", known_owner().alias("owner")
    )
    edges = build_star_edges(ships, "manager_name", "owner")
    members = materialize(
        connected_components(
            ships.select("manager_name").distinct(), "manager_name", edges
        )
    )
    groups = members.groupBy("component").agg(
        F.min("manager_name").alias("group_name"), count("*").alias("group_managers")
    )
    grouped_vessels = join_on(ships, members, ["manager_name"]).groupBy("component")
    vessel_counts = grouped_vessels.agg(count_distinct("imo_no").alias("group_vessels"))
    accounts = inner_join_all([groups, vessel_counts, members], ["component"])
    return accounts.select(
        "manager_name", "group_name", "group_managers", "group_vessels"
    )


def referral_distance(register: DataFrame, fleet: DataFrame) -> DataFrame:
    """Find each manager's nearest existing client by shortest path through shared sister-ship groups."""
    ships = register.dropna(subset="manager_name").selectExpr(
        "manager_name AS node", "glimo AS club", "imo_no"
    )
    clients = semi_join(ships, get_enrolled_vessels(fleet), ["imo_no"]).select("node")
    nearest_clients = find_nearest_origin(
        ships.select("node", "club").dropna(), clients
    )
    distances = left_join(ships.select("node").distinct(), nearest_clients, ["node"])
    return distances.selectExpr(
        "node AS manager_name", "hops", "origin AS nearest_client"
    )
