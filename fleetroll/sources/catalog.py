"""Read job inputs in any supported format and conform them to their declared schemas."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetroll.functions.names import named, normalize_name
from fleetroll.functions.numbers import key_to_string
from fleetroll.layouts import LANDED_FILES, LIST_PAGES, TABLES, Field, Layout
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.columns import (
    rename_if_present,
    require_columns,
    select_columns,
)
from fleetroll.sources import deliveries
from fleetroll.sources.csv_files import scan_csv
from fleetroll.sources.files import HadoopPath
from fleetroll.sources.list_pages import scan_page_files
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.sources.tables import open_table
from fleetroll.workspace import materialize, new_scratch_path

_FORMATS = (".parquet", ".csv", ".xlsx", ".json")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of all standard tables in ``data_dir``, keyed by table name."""
    return {name: table_path(data_dir, name) for name in TABLES}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_source(spark, table_path(data_dir, name), TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read standard tables from ``data_dir`` and return them in the order given."""
    return list(
        read_sources(
            spark, table_paths(data_dir), [TABLES[name] for name in names]
        ).values()
    )


def read_sources(
    spark: SparkSession, paths: Mapping[str, str], layouts: Sequence[Layout]
) -> dict[str, DataFrame]:
    """Call :func:`read_source` per layout and key the results by name. Listing and validation run concurrently."""
    if missing := [layout.name for layout in layouts if layout.name not in paths]:
        raise ValueError(f"No path is given for: {', '.join(missing)}")
    with ThreadPoolExecutor() as pool:
        futures = {
            layout.name: pool.submit(read_source, spark, paths[layout.name], layout)
            for layout in layouts
        }
    return {name: future.result() for name, future in futures.items()}


def read_source(
    spark: SparkSession,
    path: str,
    layout: Layout,
    keep_extra: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read Parquet, a stored table, CSV or workbooks and conform to ``layout``. Raise if a column is missing.

    For CSV and workbooks, values that fail to cast are read as null. The affected rows, and CSV records that are
    too long, are logged and written unmodified under ``quarantine``, which defaults to a scratch directory.
    """
    file_format = _detect_format(spark, path)
    if file_format not in (".csv", ".xlsx"):
        return conform_to_layout(_read_parquet(spark, path), layout, keep_extra)
    quarantine = quarantine or new_scratch_path(spark, f"rejected-{layout.name}")
    if file_format == ".csv":
        raw_df = _rename_to_layout(
            scan_csv(spark, path, layout.encoding, quarantine=f"{quarantine}/records"),
            layout,
        )
    else:
        raw_df = scan_workbooks(spark, path, layout)
    write_quarantine(
        deliveries.find_cast_failures(raw_df, layout), f"{quarantine}/cells"
    )
    return conform_to_layout(raw_df, layout, keep_extra)


def conform_to_layout(
    df: DataFrame, layout: Layout, keep_extra: bool = False
) -> DataFrame:
    """Rename and cast columns to match ``layout``, raising if any is missing. Decimal fields accept bigint as is."""
    df = _rename_to_layout(df, layout)
    dtypes = dict(df.dtypes)
    df = df.withColumns(
        {
            field.name: _cast_field(field, dtypes[field.name])
            for field in layout.fields
            if dtypes[field.name] != field.type
            and not (dtypes[field.name] == "bigint" and "decimal" in field.type)
        }
    )
    return df if keep_extra else select_columns(df, layout.columns)


def scan_workbooks(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the layout's worksheet from all workbooks under ``path`` as strings. Raise if any file is rejected."""
    workbooks = deliveries.open_workbooks(
        deliveries.scan_inbox(spark, path, layout.name), layout.tab
    )
    workbooks = materialize(deliveries.require_headers(workbooks, layout))
    if bad_file := deliveries.rejected_files(workbooks).first():
        raise ValueError(
            f"{bad_file.file_name} cannot be read as {layout.name}: {bad_file.reason}"
        )
    return select_columns(deliveries.extract_records(workbooks, layout), layout.columns)


def read_deliveries(
    spark: SparkSession, path: str, feed: str | None = None
) -> DataFrame:
    """Read files from a ``landed_files`` table or an inbox directory, optionally for a single feed."""
    if _detect_format(spark, path) != ".parquet":
        return deliveries.scan_inbox(spark, path, feed)
    files = read_source(spark, path, LANDED_FILES)
    return files if feed is None else files.where(col("feed") == feed)


def read_pages(
    spark: SparkSession, path: str, list_name: str | None = None
) -> DataFrame:
    """Read pages from a ``list_pages`` table or a directory of JSON files, optionally for a single list."""
    if _detect_format(spark, path) != ".parquet":
        return scan_page_files(spark, path, list_name or PurePosixPath(path).stem)
    pages = read_source(spark, path, LIST_PAGES)
    return ensure_parallelism(
        pages if list_name is None else pages.where(col("list_name") == list_name)
    )


def _detect_format(spark: SparkSession, path: str) -> str | None:
    """Infer the format from the path's extension, falling back to the first file under it with a known extension."""

    def get_extension(name: str) -> str | None:
        return next(
            (
                suffix
                for suffix in PurePosixPath(name.lower()).suffixes[::-1]
                if suffix in _FORMATS
            ),
            None,
        )

    return get_extension(path) or next(
        filter(None, map(get_extension, HadoopPath(spark, path).data_files())), None
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    table = open_table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _rename_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    df = rename_if_present(
        df,
        {
            _find_matching_column(field, df.columns): field.name
            for field in layout.fields
        },
    )
    require_columns(df, layout.columns, layout.name)
    return df


def _find_matching_column(field: Field, columns: list[str]) -> str | None:
    if field.name in columns:
        return field.name
    patterns = [normalize_name(header) for header in (field.name, *field.headers)]
    return next(
        (
            c
            for c in columns
            if any(fnmatchcase(normalize_name(c), p) for p in patterns)
        ),
        None,
    )


def _cast_field(field: Field, source_type: str) -> Column:
    column = named(field.name)
    if source_type == "string":
        return deliveries.cast_from_text(column, field.type)
    return (
        key_to_string(column) if field.type == "string" else column.try_cast(field.type)
    )
