"""Queries that backfill each streaming job from a data directory and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetroll.functions.dates import epoch_seconds
from fleetroll.sources.catalog import read_table, read_tables
from fleetroll.streaming import edits, imports, opportunity
from fleetroll.streaming.runtime import replay_as_stream
from fleetroll.workspace import new_scratch_path


def stream_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sheet rows, deduplicated across batches."""
    rows_df = replay_as_stream(read_table(spark, data_dir, "sheet_rows"), col("row_id"))
    return imports.import_sheet_rows(
        rows_df, new_scratch_path(spark, "sheet-stream")
    ).read()


def stream_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items of each export, flattened from the streamed pages."""
    pages_df = replay_as_stream(
        read_table(spark, data_dir, "list_pages"), epoch_seconds("fetched_at")
    )
    return imports.import_list_items(
        pages_df, new_scratch_path(spark, "list-stream")
    ).read()


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed vessel's contract status after applying all changes."""
    return edits.track_fleet_status(
        _replay_edits(spark, data_dir), new_scratch_path(spark, "fleet-status")
    ).read()


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of offers, enrolment edits and deletions, excluding changes more than a week late."""
    return edits.count_daily_changes(
        _replay_edits(spark, data_dir), new_scratch_path(spark, "daily-changes")
    ).read()


def stream_change_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-delete change with its ship type, enrolment type and fee."""
    lookup_dfs = read_tables(
        spark, data_dir, "ship_register", "ship_types", "model_list", "fee_tariff"
    )
    return edits.price_changes(
        _replay_edits(spark, data_dir),
        *lookup_dfs,
        new_scratch_path(spark, "priced-changes")
    ).read()


def stream_offer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with the first enrolment in the following 90 days, if any."""
    return edits.match_offers(
        _replay_edits(spark, data_dir), new_scratch_path(spark, "offer-outcomes")
    ).read()


def stream_manager_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final client and prospect metrics. Detail rows have no timestamp, so replay order is arbitrary."""
    detail_df = replay_as_stream(
        read_table(spark, data_dir, "office_detail"), F.hash("imo_no", "ship_name")
    )
    return opportunity.track_opportunities(
        detail_df, new_scratch_path(spark, "opportunities")
    ).read()


def _replay_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "fleet_changes"), epoch_seconds("received_at")
    )
