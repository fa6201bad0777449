"""Ship counts and fees per manager, updated incrementally as vessels change between market sheet uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from fleetroll.config import OWN_CLASS, SHEET_KEY
from fleetroll.domain.sheet import clean_vessel_rows
from fleetroll.functions.numbers import to_number, total
from fleetroll.functions.predicates import equals
from fleetroll.maintenance.uploads import each_upload, stage_uploads
from fleetroll.operators.aggregates import last_per_key, drop_null_keys
from fleetroll.operators.joins import anti_join, semi_join
from fleetroll.sources.tables import UpsertTable
from fleetroll.workspace import materialize


def refresh_vessel_report(sheet_rows: DataFrame, target: str) -> DataFrame:
    """Refresh ship counts and fees per manager, counting only the latest row for each vessel.

    Uploads that were already processed are skipped unless they have since received new rows.
    """
    spark = sheet_rows.sparkSession
    vessels = UpsertTable(spark, f"{target}/vessels", ["imo_no"])
    report = UpsertTable(spark, f"{target}/report", SHEET_KEY)
    max_row_ids = sheet_rows.groupBy("uploaded_on").max("row_id").collect()
    load_names = {
        str(day): f"{day}-to-row-{max_row_id}" for day, max_row_id in max_row_ids
    }
    pending_days = [
        day for day, name in load_names.items() if not vessels.has_load(name)
    ]
    vessel_records = _extract_vessel_records(
        sheet_rows.where(col("uploaded_on").isin(pending_days))
    )
    for upload in each_upload(stage_uploads(vessel_records)):
        _upsert_vessels_and_report(upload.rows, vessels, report, load_names[upload.day])
    return report.read_or_empty(_aggregate_report_metrics(vessel_records))


def _extract_vessel_records(sheet_rows: DataFrame) -> DataFrame:
    return clean_vessel_rows(sheet_rows).select(
        "imo_no",
        "uploaded_on",
        "row_id",
        *SHEET_KEY,
        equals("classgroup", OWN_CLASS).alias("own_class"),
        to_number(col("approx_enrol_fee")).alias("fee"),
    )


def _upsert_vessels_and_report(
    incoming: DataFrame, vessels: UpsertTable, report: UpsertTable, load_name: str
) -> None:
    """Upsert the incoming vessels and the report groups they enter or leave, deleting groups that become empty.

    Affected groups are fully recomputed, since subtracting a fee from a floating-point total leaves rounding error.
    The vessels are written last: until then the upload stays pending, so a retry recomputes its groups.
    """
    existing = vessels.read_or_empty(incoming)
    versions = materialize(
        semi_join(existing, incoming, ["imo_no"]).unionByName(incoming)
    )
    latest = last_per_key(versions, ["imo_no"], ["uploaded_on", "row_id"])
    unchanged_members = anti_join(
        semi_join(existing, versions, SHEET_KEY), incoming, ["imo_no"]
    )
    report.upsert(
        _aggregate_report_metrics(unchanged_members.unionByName(latest)),
        cleared=versions,
    )
    vessels.upsert(latest, load_name)


def _aggregate_report_metrics(vessels: DataFrame) -> DataFrame:
    return (
        drop_null_keys(vessels, SHEET_KEY)
        .groupBy(*SHEET_KEY)
        .agg(
            count("*").alias("vessels"),
            count_if("own_class").alias("lr_vessels"),
            count("fee").alias("priced_vessels"),
            total(col("fee")).alias("total_fee"),
            avg("fee").alias("mean_fee"),
        )
    )
