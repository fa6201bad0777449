"""Parse landed files in parallel, using each file's own header.

Workbooks and CSV files parse to the same schema: one row per file part, with the file's metadata columns plus
``part``, ``problem``, ``header``, ``data_rows``, ``rows`` and ``from_1904``, which flags Excel's 1904 date system.
Every file has a part 0, even if it is empty or corrupt.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    exists,
    explode,
    get,
    greatest,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split_part,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetroll.functions.csv_records import split_csv_cells, split_csv_records
from fleetroll.functions.dates import serial_to_timestamp
from fleetroll.functions.labels import concat_matching_labels
from fleetroll.functions.names import named, normalize_name, make_names_unique
from fleetroll.functions.numbers import to_number, parse_whole_number
from fleetroll.functions.text import normalize_header, token_to_null
from fleetroll.layouts import Field, Layout
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.columns import with_column_evaluated_once
from fleetroll.operators.crosstab import collect_pivot_values
from fleetroll.sources import xlsx

FILE_COLUMNS = ("file_id", "feed", "file_name", "landed_at")
RECORD_COLUMNS = (*FILE_COLUMNS, "row_no", "cells", "too_long")
COLUMNS_MISSING = "columns_missing"

_DATE_TYPES = ("date", "timestamp_ntz")
_DAYS_FROM_1900_TO_1904 = 1462


def scan_inbox(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Read the files at or under ``path`` with the schema of the ``landed_files`` table.

    ``feed`` applies to all files if given; otherwise each file's feed is its parent directory name.
    """
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        xxhash64("path").alias("file_id"),
        coalesce(lit(feed), split_part("path", lit("/"), lit(-2))).alias("feed"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("file_bytes"),
    )


def open_workbooks(
    files_df: DataFrame, sheet_name: Column | str | None = None
) -> DataFrame:
    """Parse one sheet of each workbook: the exact match for ``sheet_name``, or the first sheet by default."""
    workbooks_df = ensure_parallelism(files_df).withColumn(
        "tab", lit(sheet_name).cast("string")
    )
    passthrough_fields = [
        field for field in files_df.schema if field.name != "file_bytes"
    ]
    return workbooks_df.mapInArrow(
        xlsx.unpack,
        StructType([*passthrough_fields, *from_arrow_schema(xlsx.PART_SCHEMA)]),
    )


def open_csv(files_df: DataFrame, encoding: Column | str) -> DataFrame:
    """Parse CSV files with LF or CRLF line endings, skipping blank lines and any byte order mark."""
    utf8_text = regexp_replace(
        try_validate_utf8(col("file_bytes").cast("string")), r"\A\x{FEFF}", ""
    )
    decoded_text = call_function("decode", col("file_bytes"), lit(encoding))
    text = when(lit(encoding) == "UTF-8", utf8_text).otherwise(decoded_text)
    records_df = with_column_evaluated_once(
        ensure_parallelism(files_df), "records", split_csv_records(text)
    ).drop("file_bytes")

    records = col("records")
    part_starts = sequence(
        lit(2), greatest(size(records), lit(2)), lit(xlsx.ROWS_PER_PART)
    )
    chunked_df = records_df.withColumns(
        {
            "problem": when(records.isNull(), xlsx.UNREADABLE),
            "header": split_csv_cells(get(records, 0)),
            "data_rows": when(
                records.isNotNull(), greatest(size(records) - 1, lit(0))
            ).cast("bigint"),
            "from_1904": lit(False),
            "parts": transform(
                part_starts, lambda start: F.slice(records, start, xlsx.ROWS_PER_PART)
            ),
        }
    ).drop("records")
    parts_df = chunked_df.select(
        "*", posexplode_outer("parts").alias("part", "records")
    ).drop("parts")
    # A single task splits a file into records. Repartition to parallelize the far more expensive cell parsing.
    parts_df = parts_df.repartition("file_id", "part")

    def parse_record(record: Column, index: Column) -> Column:
        row_no = col("part") * xlsx.ROWS_PER_PART + index + 2
        return struct(row_no.alias("row_no"), split_csv_cells(record).alias("cells"))

    return parts_df.withColumn("rows", transform(records, parse_record)).drop("records")


def require_headers(parsed_df: DataFrame, required_layout: Layout) -> DataFrame:
    """Flag readable files in which a column of ``required_layout`` has no exact header match."""
    positions = array(
        *(
            _first_header_position(col("header"), _accepted_headers(field))
            for field in required_layout.fields
        )
    )
    missing_reason = when(exists(positions, isnull), COLUMNS_MISSING)
    return parsed_df.withColumn("problem", coalesce("problem", missing_reason))


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per rejected file, with the rejection reason."""
    rejected_df = parsed_df.where((col("part") == 0) & col("problem").isNotNull())
    return rejected_df.select(*FILE_COLUMNS, col("problem").alias("reason"))


def extend_layout_from_headers(parsed_df: DataFrame, layout: Layout) -> Layout:
    """Return the layout plus a string column for each undeclared header, using its normalized name."""
    headers_df = parsed_df.select(
        explode(transform("header", normalize_header)).alias("title")
    )
    declared_headers = {
        normalize_name(name)
        for field in layout.fields
        for name in (field.name, *field.headers)
    }
    extra_headers = [
        header
        for (header,) in collect_pivot_values(headers_df)
        if header and header not in declared_headers
    ]
    reserved_names = [*RECORD_COLUMNS, *layout.columns]
    names = make_names_unique([*reserved_names, *extra_headers])[len(reserved_names) :]
    fields = (
        Field(name, headers=(header,)) for name, header in zip(names, extra_headers)
    )
    return replace(layout, fields=(*layout.fields, *fields))


def extract_records(
    parsed_df: DataFrame, layout: Layout, loose_headers: bool = False
) -> DataFrame:
    """Return one row per record in the valid files, with the layout's columns as strings.

    Each column maps to the leftmost matching header in the record's source file, and is null if no
    header matches or the cell is a null token. ``loose_headers`` ignores case and surrounding
    whitespace. ``cells`` holds the raw record, and ``too_long`` flags records with more fields than the header.
    Excel serial dates in date columns are normalized to the 1900 date system.
    """
    header = transform("header", normalize_header) if loose_headers else col("header")
    normalize = normalize_name if loose_headers else str
    valid_df = parsed_df.where(col("problem").isNull()).withColumn("header", header)
    positions = [
        _first_header_position(
            col("header"), [normalize(name) for name in _accepted_headers(field)]
        )
        for field in layout.fields
    ]
    mapped_df = valid_df.withColumns(
        {"places": array(*positions), "width": size("header")}
    )
    records_df = mapped_df.select(
        *FILE_COLUMNS, "places", "width", "from_1904", inline_outer("rows")
    )

    def extract_cell(index: int, field: Field) -> Column:
        cell = token_to_null(try_element_at("cells", col("places")[index]))
        if field.type not in _DATE_TYPES:
            return cell
        return coalesce(
            when(col("from_1904"), to_number(cell) + _DAYS_FROM_1900_TO_1904).cast(
                "string"
            ),
            cell,
        )

    return records_df.where(col("row_no").isNotNull()).select(
        *FILE_COLUMNS,
        "row_no",
        "cells",
        (size("cells") > col("width")).alias("too_long"),
        *(
            extract_cell(index, field).alias(field.name)
            for index, field in enumerate(layout.fields)
        ),
    )


def typed_columns(layout: Layout) -> list[Column]:
    """Return expressions that cast string columns to the layout's types. Values that fail to cast become null."""
    return [
        cast_from_text(named(field.name), field.type).alias(field.name)
        for field in layout.fields
    ]


def find_cast_failures(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Return (cells, reason) for each row with a non-null string that cannot be cast to its column's type."""
    failure_conditions = {
        f"{field.name} is not {field.type}": named(field.name).isNotNull()
        & typed_col.isNull()
        for field, typed_col in zip(layout.fields, typed_columns(layout))
    }
    cells = struct(*map(named, layout.columns))
    return raw_df.select(
        cells.alias("cells"), concat_matching_labels(failure_conditions).alias("reason")
    ).dropna(subset="reason")


def cast_from_text(cell: Column, dtype: str) -> Column:
    """Cast a string cell to ``dtype``, or null on failure. Numbers in date columns are read as Excel serial dates."""
    if dtype == "string":
        return cell
    if dtype in ("int", "bigint"):
        return parse_whole_number(cell).try_cast(dtype)
    if dtype == "double":
        return to_number(cell)
    if dtype.startswith("decimal"):
        return when(to_number(cell).isNotNull(), cell.try_cast(dtype))
    if dtype in _DATE_TYPES:
        return coalesce(
            serial_to_timestamp(to_number(cell)).cast(dtype), cell.try_cast(dtype)
        )
    return cell.try_cast(dtype)


def _accepted_headers(field: Field) -> Sequence[str]:
    return field.headers or (field.name,)


def _first_header_position(header: Column, names: Sequence[str]) -> Column:
    positions = array(*(array_position(header, name) for name in names))
    return array_min(array_remove(positions, 0)).cast("int")
