"""Quarantine rejected input and log it for review."""

import logging

from pyspark.sql import DataFrame

from fleetroll.sources.tables import ParquetTable

logger = logging.getLogger(__name__)


def write_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with ``rejected_df`` and log the row count per ``reason``.

    If there are no rejected rows, no table is created, but one from a previous run is emptied.
    """
    table = ParquetTable(rejected_df.sparkSession, path)
    counts = dict(rejected_df.groupBy("reason").count().collect())
    if counts or table.exists():
        table.replace(rejected_df)
    if counts:
        logger.warning("Set aside in %s: %s", path, counts)
