"""Ship register maintenance: ingest new deliveries and build one golden record per vessel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when

from fleetroll.functions.text import sorted_join
from fleetroll.ingest.files import load_register_workbooks
from fleetroll.layouts import SHIP_REGISTER
from fleetroll.operators.aggregates import last_per_key
from fleetroll.operators.joins import anti_join, join_on, with_membership_flag
from fleetroll.operators.sieve import sieve
from fleetroll.operators.voting import VoteCounts, split_by_key_uniqueness
from fleetroll.sources.tables import overwrite_table

GOLDEN_COLUMNS = (
    "ship_name",
    "manager_name",
    "manager_country",
    "type_detail",
    "gb_owner",
    "gt",
    "dob",
    "cob",
    "glimo",
)


def refresh_register(
    ship_register: DataFrame, landed_files: DataFrame, target: str
) -> DataFrame:
    """Replace each delivered vessel's rows with those from its latest workbook and write the register."""
    delivered = load_register_workbooks(
        landed_files, f"{target}/deliveries", require_number=True
    )
    latest_files = last_per_key(
        delivered.select("imo_no", "landed_at", "file_id"),
        ["imo_no"],
        ["landed_at", "file_id"],
    )
    unmatched, candidates = sieve(ship_register, delivered, "imo_no")
    latest_files = with_membership_flag(
        latest_files, candidates, ["imo_no"], "was_stored"
    )
    incoming = join_on(delivered, latest_files, ["imo_no", "file_id"]).select(
        *SHIP_REGISTER.columns,
        when(col("was_stored") == "Y", "replaced").otherwise("added").alias("outcome"),
        col("file_id").alias("source_file_id"),
    )
    unchanged = unmatched.unionByName(
        anti_join(candidates, delivered, ["imo_no"])
    ).withColumn("outcome", lit("kept"))
    return overwrite_table(
        incoming.unionByName(unchanged, allowMissingColumns=True), f"{target}/register"
    )


def store_golden_records(ship_register: DataFrame, target: str) -> DataFrame:
    """Write one row per vessel, so that joins to the register do not fan out and inflate ship counts and fees."""
    return overwrite_table(
        golden_records(ship_register).sortWithinPartitions("imo_no"), target
    )


def golden_records(register: DataFrame) -> DataFrame:
    """Return one row per vessel with all its classes and each column's non-null mode (smallest value on ties)."""
    unique_rows, duplicate_rows = split_by_key_uniqueness(register, "imo_no")
    votes = VoteCounts(duplicate_rows, "imo_no", [*GOLDEN_COLUMNS, "class1"])
    resolved = votes.counted.groupBy("imo_no").agg(
        F.sum(when(col("ballot") == "class1", col("votes"))).alias("source_rows"),
        *map(votes.winner, GOLDEN_COLUMNS),
        sorted_join(collect_list(votes.value("class1")), "|").alias("classes"),
    )
    return resolved.union(
        unique_rows.select("imo_no", lit(1), *GOLDEN_COLUMNS, "class1")
    )
