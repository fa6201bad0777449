"""Ingest landed CSV files and workbooks. Each job writes valid rows and quarantines rejected data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    transform,
    when,
)

from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.numbers import vessel_number
from fleetroll.functions.text import strip
from fleetroll.layouts import (
    COUNTRY_AREAS,
    FLEET_LIST,
    MARKET_SHEET,
    SHIP_REGISTER,
    VESSEL_NUMBER_HEADERS,
    Layout,
)
from fleetroll.operators.joins import join_on
from fleetroll.sources.deliveries import (
    COLUMNS_MISSING,
    FILE_COLUMNS,
    extract_records,
    open_csv,
    open_workbooks,
    rejected_files,
    require_headers,
    typed_columns,
    find_cast_failures,
)
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.sources.tables import overwrite_table
from fleetroll.workspace import materialize

_FLEET_TEXT_COLUMNS = (
    "ship_name",
    "client_name",
    "status",
    "contract_signed_date",
    "remarks",
)


def load_fleet_files(landed_files: DataFrame, target: str) -> DataFrame:
    """Load fleet CSV files with varying headers into one table with canonical vessel numbers."""
    parsed_files = open_csv(_filter_by_feed(landed_files, "fleet"), FLEET_LIST.encoding)
    parsed_files = materialize(require_headers(parsed_files, FLEET_LIST.only("lr_no")))
    records = extract_records(
        parsed_files, FLEET_LIST.only("lr_no", *_FLEET_TEXT_COLUMNS)
    )
    _write_quarantine(
        parsed_files, records.where("too_long"), "record_too_long", target
    )
    valid_df = records.where("NOT too_long")
    result_df = valid_df.select(
        "file_id", vessel_number("lr_no").alias("imo_no"), *_FLEET_TEXT_COLUMNS
    )
    return overwrite_table(result_df, f"{target}/rows")


def load_area_files(landed_files: DataFrame, target: str) -> DataFrame:
    """Load ISO-8859-1 country-to-area files and count the records and files for each mapping."""
    parsed_files = open_csv(
        _filter_by_feed(landed_files, "areas"), COUNTRY_AREAS.encoding
    )
    parsed_files = materialize(require_headers(parsed_files, COUNTRY_AREAS))
    records = extract_records(parsed_files, COUNTRY_AREAS)
    _write_quarantine(
        parsed_files, records.where("too_long"), "record_too_long", target
    )
    mappings = (
        records.where("NOT too_long")
        .groupBy(*COUNTRY_AREAS.columns)
        .agg(
            count("*").alias("records"),
            count_distinct("file_id").alias("files"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return overwrite_table(mappings, f"{target}/rows")


def load_register_workbooks(
    landed_files: DataFrame, target: str, require_number: bool = False
) -> DataFrame:
    """Load the first worksheet of each register workbook into a typed table with source file id and row number.

    If ``require_number`` is set, rows without a parseable vessel number are also quarantined.
    """
    parsed_files = open_workbooks(_filter_by_feed(landed_files, "register"))
    parsed_files = materialize(
        require_headers(parsed_files, SHIP_REGISTER.only("imo_no"))
    )
    records = extract_records(parsed_files, SHIP_REGISTER)
    typed_df = records.select(
        *FILE_COLUMNS, "row_no", "cells", *typed_columns(SHIP_REGISTER)
    )
    is_rejected = col("imo_no").isNull() & lit(require_number)
    _write_quarantine(
        parsed_files, typed_df.where(is_rejected), "vessel_number_missing", target
    )
    result_df = typed_df.where(~is_rejected).select(
        "file_id", "landed_at", "row_no", *SHIP_REGISTER.columns
    )
    return overwrite_table(result_df, f"{target}/rows")


def load_typed_workbooks(files: DataFrame, layout: Layout, target: str) -> DataFrame:
    """Load the layout's worksheet from each workbook, casting dates, booleans and numbers to the declared types.

    Invalid files are quarantined. A cell that fails to cast becomes null, and its raw row goes to ``rejected_cells``.
    """
    parsed_files = materialize(
        require_headers(open_workbooks(files, layout.tab), layout)
    )
    records = extract_records(parsed_files, layout)
    write_quarantine(rejected_files(parsed_files), f"{target}/rejected_files")
    write_quarantine(find_cast_failures(records, layout), f"{target}/rejected_cells")
    return overwrite_table(records.select(*typed_columns(layout)), f"{target}/rows")


def audit_files(landed_files: DataFrame) -> DataFrame:
    """Validate landed files before loading and link each duplicate file to its first occurrence."""
    size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
    files = landed_files.select(
        "file_id", "feed", size, sha2("file_bytes", 256).alias("digest"), "file_bytes"
    )
    failure_conditions = {
        "empty": col("data_rows") == 0,
        COLUMNS_MISSING: ~_has_required_headers(),
    }
    validation_status = coalesce(
        "problem", first_matching_label(failure_conditions, "ok")
    ).alias("verdict")
    first_parts = _open_by_feed(files).where(col("part") == 0)
    audit_df = materialize(
        first_parts.select(
            "file_id", "feed", "size_bytes", validation_status, "data_rows", "digest"
        )
    )

    originals = audit_df.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    return (
        join_on(audit_df, originals, ["digest"])
        .withColumn("copy_of", nullif("copy_of", "file_id"))
        .drop("digest")
    )


def _open_by_feed(files: DataFrame) -> DataFrame:
    """Parse each file in its feed's format. Files from unknown feeds have no encoding, so they are unreadable."""
    feed = col("feed")
    is_workbook = feed.isin("sheet", "register")
    workbooks = open_workbooks(
        files.where(is_workbook), when(feed == "sheet", MARKET_SHEET.tab)
    )
    encoding = when(feed == "fleet", FLEET_LIST.encoding).when(
        feed == "areas", COUNTRY_AREAS.encoding
    )
    return workbooks.unionByName(open_csv(files.where(~is_workbook), encoding))


def _filter_by_feed(files: DataFrame, feed: str) -> DataFrame:
    return files.where(col("feed") == feed)


def _write_quarantine(
    parsed_files: DataFrame, records: DataFrame, reason: str, target: str
) -> None:
    rejected_df = records.select(
        *FILE_COLUMNS, lit(reason).alias("reason"), "row_no", "cells"
    )
    write_quarantine(
        rejected_df.unionByName(rejected_files(parsed_files), allowMissingColumns=True),
        f"{target}/quarantine",
    )


def _has_required_headers() -> Column:
    headers = transform("header", lambda header: lower(strip(header)))

    def has_any(*names: str) -> Column:
        return (
            F.size(array_intersect(headers, lit([name.lower() for name in names]))) > 0
        )

    feed = col("feed")
    return (
        when(feed == "sheet", has_any("Technical.Manager") & has_any("ClassGroup"))
        .when(feed == "register", has_any("IMO No"))
        .when(feed == "fleet", has_any(*VESSEL_NUMBER_HEADERS))
        .when(feed == "areas", has_any("Area"))
    )
