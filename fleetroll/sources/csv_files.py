"""Read and write Excel-style CSV: a header row, quotes escaped by doubling, and empty fields for nulls."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetroll.functions.csv_records import split_csv_cells
from fleetroll.functions.names import named, make_names_unique
from fleetroll.functions.text import token_to_null
from fleetroll.operators.profiling import narrow_types
from fleetroll.session import session_settings
from fleetroll.sources.files import HadoopPath
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.workspace import materialize, new_scratch_path

# charToEscapeQuoteEscaping would otherwise default to NUL, which drops any NUL that precedes a quote.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_SCAN_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
_FILE_PATH_COLUMN = "_metadata.file_path"
# Spark's defaults would trim surrounding whitespace and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    infer_types: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, converting null tokens to null and leaving other values unchanged.

    Columns are strings unless ``infer_types`` is set, which requires a full scan. Short records are padded with
    nulls. Records with too many fields are logged and written intact to ``quarantine``, or to a scratch directory.
    """
    header = spark.read.csv(path, encoding=encoding, **_SCAN_OPTIONS).columns
    *_, corrupt_col, file_col = make_names_unique(
        [*header, "uneven_record", "file_name"]
    )
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, corrupt_col)]
    )
    options = {
        **_SCAN_OPTIONS,
        "encoding": encoding,
        "columnNameOfCorruptRecord": corrupt_col,
    }
    path_if_too_long = when(
        size(split_csv_cells(col(corrupt_col))) > len(header), col(_FILE_PATH_COLUMN)
    ).alias(file_col)
    scans = (
        spark.read.csv(path, schema, lineSep=line_sep, **options)
        .where(file_filter)
        .select("*", path_if_too_long)
        for line_sep, file_filter in _line_ending_filters(spark, path).items()
    )
    # Materialize so that records are parsed only once and downstream stages can split a large file.
    records_df = materialize(reduce(DataFrame.union, scans))

    rejected_df = records_df.dropna(subset=file_col).select(
        file_col, corrupt_col, lit("record_too_long")
    )
    write_quarantine(
        rejected_df.toDF("file_name", "record", "reason"),
        quarantine or new_scratch_path(spark, "long-records"),
    )
    valid_df = records_df.where(isnull(file_col)).select(
        *(token_to_null(named(name)).alias(name) for name in header)
    )
    return narrow_types(valid_df) if infer_types else valid_df


def write_csv(
    df: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    partition_by: str | None = None,
    skip_empty: bool = False,
) -> None:
    """Overwrite a directory with UTF-8 CSV files, each with a header. Sort order is preserved in file name order.

    ``header`` overrides the column names and may contain names that differ only in case. Only previous
    CSV output is overwritten: raises ``FileExistsError`` if the path contains any other data file.
    """
    if skip_empty and df.isEmpty():
        return
    for name in HadoopPath(df.sparkSession, path).data_files():
        if not (name.startswith("part-") and name.endswith(".csv")):
            raise FileExistsError(
                f"{path} holds {name}, which is not from an earlier CSV output."
            )
    header = list(header or df.columns)
    case_sensitive = len({name.lower() for name in header}) < len(header)
    with session_settings(
        df.sparkSession, {"spark.sql.caseSensitive": "true"} if case_sensitive else {}
    ):
        df.toDF(*header).write.save(
            path, "csv", "overwrite", partition_by, **_WRITE_OPTIONS
        )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`, matching columns by position. Only empty fields become null."""
    return spark.read.csv(
        path, schema, multiLine=True, lineSep="\n", recursiveFileLookup=True, **_DIALECT
    )


def _line_ending_filters(spark: SparkSession, path: str) -> dict[str, Column]:
    """Map each line ending in use (LF or CRLF) to a predicate that selects the files using it.

    Spark's auto-detection also rewrites line breaks inside quoted fields, so the ending is detected from each
    file's first line with balanced quotes. File names are collected only if the directory has mixed endings.
    """
    lines_df = spark.read.text(path, lineSep="\n").where(
        col("_metadata.file_block_start") == 0
    )
    indexed_df = lines_df.select(
        col(_FILE_PATH_COLUMN).alias("file"),
        "value",
        monotonically_increasing_id().alias("place"),
    )
    balanced_df = indexed_df.where(regexp_count("value", lit('"')) % 2 == 0)
    files_df = materialize(
        balanced_df.groupBy("file").agg(
            min_by(col("value").endswith("\r"), "place").alias("is_crlf")
        )
    )
    crlf_flags = {
        is_crlf for (is_crlf,) in files_df.select("is_crlf").distinct().collect()
    }
    if len(crlf_flags) < 2:
        return {"\r\n" if True in crlf_flags else "\n": lit(True)}
    is_crlf = col(_FILE_PATH_COLUMN).isin(
        [row.file for row in files_df.where("is_crlf").collect()]
    )
    return {"\r\n": is_crlf, "\n": ~is_crlf}
