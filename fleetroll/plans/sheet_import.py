"""Import one tab from multiple workbooks into a cleaned, typed and deduplicated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetroll.domain.sheet import LABEL_COLUMNS
from fleetroll.layouts import MARKET_SHEET
from fleetroll.operators.aggregates import distinct_rows, first_per_key
from fleetroll.operators.cleaning import clean_cells
from fleetroll.operators.columns import require_columns, select_columns
from fleetroll.sources.catalog import read_deliveries
from fleetroll.sources.database import DatabaseTable
from fleetroll.sources.deliveries import (
    extract_records,
    open_workbooks,
    rejected_files,
    typed_columns,
    find_cast_failures,
    extend_layout_from_headers,
)
from fleetroll.sources.loading import insert_if_absent
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.sources.typed_tables import TypedDatabaseTable, TypedFolderTable
from fleetroll.workspace import materialize, new_scratch_path

FEED = "sheet"

_ARRIVAL_ORDER = ("landed_at", "file_name", "file_id", "row_no")


def run(
    spark: SparkSession,
    source: str,
    target: str,
    tab: str = MARKET_SHEET.tab,
    keys: Sequence[str] = (),
    quarantine: str | None = None,
    database_url: str | None = None,
    all_columns: bool = False,
    timestamps: Sequence[str] = (),
    booleans: Sequence[str] = (),
) -> DataFrame:
    """Clean the named tab of every workbook at the source and append the rows to the target table.

    Columns listed in ``timestamps`` and ``booleans`` are cast to those types. Other column types are
    inferred: integer or numeric if all values allow it, and string otherwise.

    If ``keys`` is set, rows whose key already exists are skipped; otherwise, a rerun appends them
    again. ``all_columns`` also imports columns that are not in the market sheet layout. Invalid files are
    logged and recorded at ``quarantine``, and failed timestamp or boolean casts in its ``cells`` subfolder.
    If ``database_url`` is set, ``target`` is a table in that database. Returns the cleaned rows, with numbers as strings.
    """
    files = read_deliveries(spark, source, FEED)
    types = dict.fromkeys(timestamps, "timestamp_ntz") | dict.fromkeys(
        booleans, "boolean"
    )
    cleaned_df = clean_workbooks(
        files,
        quarantine or new_scratch_path(spark, "rejected-files"),
        tab,
        keys,
        all_columns,
        types,
    )
    # Store keys and labels as strings so that comparisons remain exact.
    string_cols = [*keys, *LABEL_COLUMNS]
    if database_url:
        table = TypedDatabaseTable(
            DatabaseTable(spark, database_url, target), string_cols
        )
    else:
        table = TypedFolderTable(spark, target, string_cols)
    insert_if_absent(cleaned_df, table, keys)
    return cleaned_df


def clean_workbooks(
    files: DataFrame,
    quarantine: str,
    tab: str,
    keys: Sequence[str] = (),
    all_columns: bool = False,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean and deduplicate the rows of all files. If ``keys`` is set, keep the first row per key in arrival order.

    Columns are strings unless overridden in ``types``.
    """
    workbooks_df = materialize(open_workbooks(files, tab))
    write_quarantine(rejected_files(workbooks_df), quarantine)
    layout = (
        extend_layout_from_headers(workbooks_df, MARKET_SHEET)
        if all_columns
        else MARKET_SHEET
    )
    layout = layout.with_types(types or {})
    records = extract_records(workbooks_df, layout, loose_headers=True)
    require_columns(records, [*keys, *(types or ())], layout.name)
    if types:
        write_quarantine(find_cast_failures(records, layout), f"{quarantine}/cells")
        records = records.select(*_ARRIVAL_ORDER, *typed_columns(layout))
    if not keys:
        return materialize(
            distinct_rows(clean_cells(select_columns(records, layout.columns)))
        )
    cleaned_df = clean_cells(
        select_columns(records, [*layout.columns, *_ARRIVAL_ORDER])
    )
    return materialize(
        first_per_key(cleaned_df, keys, _ARRIVAL_ORDER).drop(*_ARRIVAL_ORDER)
    )
