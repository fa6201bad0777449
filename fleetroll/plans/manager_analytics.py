"""Aggregate the market sheet into per-manager fee metrics and ship counts by type and class."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    map_entries,
    map_values,
    transform,
    try_divide,
)

from fleetroll.config import SHEET_KEY
from fleetroll.domain.sheet import LABEL_COLUMNS, CROSSTAB_DIMENSIONS
from fleetroll.functions.names import normalize_name, make_names_unique
from fleetroll.functions.numbers import array_sum, to_number
from fleetroll.layouts import MARKET_SHEET
from fleetroll.operators.cleaning import strip_columns
from fleetroll.operators.crosstab import (
    CountColumn,
    build_count_columns,
    count_of,
    sparse_crosstab,
)
from fleetroll.operators.ordered import order_report
from fleetroll.sources.catalog import conform_to_layout, read_source
from fleetroll.sources.csv_files import write_csv
from fleetroll.sources.database import DatabaseTable
from fleetroll.sources.loading import MONEY, open_table
from fleetroll.sources.tables import ParquetTable
from fleetroll.workspace import materialize

logger = logging.getLogger(__name__)

REQUIRED_LAYOUT = MARKET_SHEET.only(*LABEL_COLUMNS, "approx_enrol_fee")

_FEE_METRICS = ("whole_fleet_total_enrol_fee", "whole_fleet_cpe")
_METRICS = (
    "fleet_total",
    "total_class_ship_count",
    "whole_fleet_no_of_ships",
    *_FEE_METRICS,
)


@dataclass(frozen=True)
class AnalyticsReport:
    """Aggregated report data that can be output in wide or compact format."""

    lines: DataFrame
    columns: list[CountColumn]

    def compact(self) -> DataFrame:
        """Return the report with a fixed schema, each dimension's counts as ``|``-delimited ``label=count`` pairs."""
        count_cols = _format_label_counts("ship").alias(
            "ship_type_counts"
        ), _format_label_counts("class").alias("class_counts")
        return self.lines.select(*SHEET_KEY, *count_cols, *_METRICS)

    def write_csv(self, target: str) -> None:
        """Overwrite the target CSV with one column per label, using labels verbatim as headers, in ascending key order."""
        header = self._names(
            [column.heading for column in self.columns], ignore_case=False
        )
        write_csv(self._wide(order_report(self.lines, SHEET_KEY)), target, header)

    def table_rows(self, money: str = MONEY) -> DataFrame:
        """Return the wide report with SQL-friendly column names. Fee metrics are cast to ``money``, null on overflow."""
        cast_df = self.lines.withColumns(
            {metric: col(metric).try_cast(money) for metric in _FEE_METRICS}
        )
        return self._wide(cast_df).toDF(
            *self._names([normalize_name(c.heading) for c in self.columns])
        )

    def keep_oversized(self, money: str, path: str, load: str = "") -> None:
        """Append fee metrics that overflow ``money`` to the table at ``path`` at full precision, and log their count."""
        metrics_df = self.lines.unpivot(
            list(SHEET_KEY), list(_FEE_METRICS), "figure", "amount"
        ).dropna(subset="amount")
        overflow_df = metrics_df.where(col("amount").try_cast(money).isNull())
        if count := overflow_df.count():
            reason = lit(f"exceeds {money.upper()}")
            ParquetTable(self.lines.sparkSession, path).append(
                overflow_df.withColumn("reason", reason), load
            )
            logger.warning(
                "%s fee figures exceed %s and are kept in %s", count, money, path
            )

    def _wide(self, df: DataFrame) -> DataFrame:
        return df.select(*SHEET_KEY, *map(count_of, self.columns), *_METRICS)

    def _names(self, headers: list[str], ignore_case: bool = True) -> list[str]:
        reserved = [*SHEET_KEY, *_METRICS]
        return [
            *SHEET_KEY,
            *make_names_unique([*reserved, *headers], ignore_case)[len(reserved) :],
            *_METRICS,
        ]


def run(
    spark: SparkSession,
    source: str,
    csv_target: str,
    table_target: str,
    database_url: str | None = None,
    money: str = MONEY,
    oversized_target: str | None = None,
) -> DataFrame:
    """Aggregate ships and fees per manager from the stored sheet, and write them to a CSV folder and a table.

    The CSV is overwritten and keeps full precision. The table is appended to, with fee metrics cast to the
    type ``money``. Values that overflow are null in the table and are saved with their keys in the folder
    ``oversized_target``, which defaults to the CSV path suffixed with ``_oversized``. If ``database_url`` is
    set, ``source`` and ``table_target`` are table names in that database.
    """
    if database_url:
        sheet = materialize(
            conform_to_layout(
                DatabaseTable(spark, database_url, source).read(), REQUIRED_LAYOUT
            )
        )
    else:
        sheet = read_source(spark, source, REQUIRED_LAYOUT)
    report = manager_analytics(sheet)
    report.write_csv(csv_target)
    report.keep_oversized(
        money, oversized_target or f"{csv_target.rstrip('/')}_oversized"
    )
    open_table(spark, table_target, database_url).append(report.table_rows(money))
    return report.compact()


def manager_analytics(sheet: DataFrame) -> AnalyticsReport:
    """Build one report row per non-null key with at least one ship type or class. Unparseable fees are ignored."""
    trimmed_df = strip_columns(
        sheet, ["technical_manager", *CROSSTAB_DIMENSIONS.values(), "approx_enrol_fee"]
    )
    fees_df = trimmed_df.select(
        *LABEL_COLUMNS, to_number(col("approx_enrol_fee")).alias("fees")
    )
    fees_df = fees_df.withColumn("priced_rows", col("fees").isNotNull().cast("int"))
    class_total = array_sum(map_values("class"))
    report_df = sparse_crosstab(
        fees_df, SHEET_KEY, CROSSTAB_DIMENSIONS, sums=["fees", "priced_rows"]
    ).withColumns(
        {
            "fleet_total": array_sum(map_values("ship")),
            "total_class_ship_count": class_total,
            "whole_fleet_no_of_ships": class_total,
            "whole_fleet_total_enrol_fee": col("fees"),
            "whole_fleet_cpe": try_divide("fees", "priced_rows"),
        }
    )
    report_df = materialize(report_df.drop("fees", "priced_rows"))
    return AnalyticsReport(
        report_df, build_count_columns(report_df, CROSSTAB_DIMENSIONS)
    )


def _format_label_counts(dimension: str) -> Column:
    entries = transform(
        map_entries(dimension),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return array_join(entries, "|")
