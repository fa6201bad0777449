"""Sister ship reports: group roles and upsell opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnotnull, when

from fleetroll.domain.enrolment import listed_vessels
from fleetroll.functions.predicates import equals
from fleetroll.operators.aggregates import group_count
from fleetroll.operators.groups import assign_sister_roles
from fleetroll.operators.joins import join_on, left_join
from fleetroll.operators.ordered import RangePartitionedWindow


def sister_roles(register: DataFrame) -> DataFrame:
    """Return the sister group size and role for each register row."""
    return assign_sister_roles(
        register.select("imo_no", "glimo", "dob"), "glimo", "dob"
    )


def sister_upsell(register: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return unenrolled ships that have an enrolled sister, with the nearest preceding one in build order."""
    members = (
        register.dropna(subset="glimo")
        .groupBy("imo_no", "glimo")
        .agg(F.min("dob").alias("dob"))
    )
    ships = left_join(members, listed_vessels(fleet), ["imo_no"]).select(
        *members.columns,
        isnotnull("enrolled").alias("has_offer"),
        (~equals("enrolled", True)).alias("unsold"),
        bitwise_not("imo_no").alias("falling_number"),
    )
    # Within a build month, enrolled ships sort first, by descending IMO number, so an unenrolled ship
    # built in that month gets the one with the lowest number as its preceding sister.
    window = RangePartitionedWindow.of(
        ships, ["glimo"], ["dob", "unsold", "falling_number"]
    )
    candidate_imo_no = when(~col("unsold") & isnotnull("dob"), col("imo_no"))
    unenrolled = window.previous("preceding_sister", candidate_imo_no).rows.where(
        "unsold"
    )
    enrolled_counts = group_count(
        window.rows.where("NOT unsold"), ["glimo"], "enrolled_sisters"
    )
    sales_leads = join_on(unenrolled, enrolled_counts, ["glimo"])
    return sales_leads.select(
        *members.columns, "enrolled_sisters", "preceding_sister", "has_offer"
    )
