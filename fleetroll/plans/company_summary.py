"""Manager summary grouped by company, so that name variants do not split a fleet or its cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetroll.config import CORRECTED, MANAGER_KEY
from fleetroll.matching.names import resolve_manager_companies
from fleetroll.operators.joins import join_on
from fleetroll.operators.ordered import order_report
from fleetroll.plans.manager_summary import manager_summary
from fleetroll.sources.csv_files import write_csv
from fleetroll.sources.tables import overwrite_table
from fleetroll.workspace import materialize

COMPANY_KEY = ("company_name", "manager_country", "area")


def run(office_detail: DataFrame, target: str) -> DataFrame:
    """Summarise vessel detail rows by company, country and area, using the corrected profile.

    Writes the report to ``summary_csv`` and the manager-to-company mapping to the ``companies`` table, both under ``target``.
    """
    companies = overwrite_table(
        resolve_manager_companies(office_detail), f"{target}/companies"
    )
    with_company = join_on(
        office_detail,
        companies.select("manager_name", "company_name"),
        ["manager_name"],
    )
    aggregated = manager_summary(
        with_company.withColumn("manager_name", col("company_name")), CORRECTED
    )
    measure_columns = [
        column for column in aggregated.columns if column not in MANAGER_KEY
    ]
    # The canonical company name is itself a manager name variant, so it always has a match in companies.
    summary = materialize(
        join_on(aggregated, companies, ["manager_name"]).select(
            *COMPANY_KEY, "spellings", *measure_columns
        )
    )
    write_csv(order_report(summary, COMPANY_KEY), f"{target}/summary_csv")
    return summary
