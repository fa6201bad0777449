"""Run the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetroll.matching import accounts, companies, names, vessels
from fleetroll.sources.catalog import read_table, read_tables


def manager_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group managers into sales accounts by shared owners."""
    return accounts.group_managers_by_owner(
        read_table(spark, data_dir, "ship_register")
    )


def referral_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each manager's nearest existing client through shared sister ships, as a possible referral."""
    return accounts.referral_distance(
        *read_tables(spark, data_dir, "ship_register", "fleet_list")
    )


def manager_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each manager's name variants so that reports do not split its fleet."""
    return names.manager_name_clusters(read_table(spark, data_dir, "ship_register"))


def client_manager_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matching register managers for the fleet list's manually entered client names."""
    return names.match_clients_to_managers(
        *read_tables(spark, data_dir, "fleet_list", "ship_register")
    )


def company_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the manager, owner and client names from all sources to one identity per company."""
    tables = read_tables(
        spark, data_dir, "ship_register", "fleet_list", "sheet_rows", "office_detail"
    )
    return companies.resolve_companies(*tables)


def comparable_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three modelled ships closest in size to each ship that has no computer model."""
    return vessels.comparable_vessels(
        *read_tables(spark, data_dir, "ship_register", "model_list")
    )
