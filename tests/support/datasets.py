"""Helpers for building test datasets and reading them with Spark, DuckDB or plain Python."""

from concurrent.futures import Executor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetroll.layouts import TABLES
from fleetroll.registry import all_queries
from fleetroll.sources.catalog import read_table, table_path, table_paths
from tests.support.result_columns import RESULT_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named standard table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, pa.schema((f.name, _ARROW_TYPES[f.type]) for f in TABLES[name].fields)
    )


def frame(spark, name, rows, columns=None):
    """Create a DataFrame for a standard table from dicts, or from tuples if ``columns`` is given."""
    rows = [dict(zip(columns, row)) for row in rows] if columns else rows
    return spark.createDataFrame(build_arrow_table(name, rows), TABLES[name].ddl)


def write_tables(folder: Path, tables):
    """Write every standard table to ``folder`` as Parquet. Those missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return folder


class Dataset:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.paths = table_paths(self.folder)
        self._started = {}

    def rows(self, table):
        return pq.read_table(self.paths[table]).to_pylist()

    def frame(self, table):
        return read_table(self.spark, self.folder, table)

    def start(self, name, executor: Executor) -> None:
        """Submit a query to run in the background. Call :meth:`query` to get its result."""
        self._started[name] = executor.submit(self._run, name)

    def query(self, name) -> pa.Table:
        return (
            self._started.pop(name).result()
            if name in self._started
            else self._run(name)
        )

    def sql(self, statement, **table_overrides) -> pa.Table:
        with duckdb.connect() as conn:
            for name, path in self.paths.items():
                has_override = name in table_overrides
                conn.register(
                    name,
                    (
                        build_arrow_table(name, table_overrides[name])
                        if has_override
                        else pq.read_table(path)
                    ),
                )
            return conn.sql(statement).to_arrow_table()

    def _run(self, name) -> pa.Table:
        result_df = all_queries()[name](self.spark.newSession(), self.folder)
        schema_ddl = ", ".join(map(" ".join, result_df.dtypes))
        assert schema_ddl == RESULT_COLUMNS.get(
            name, schema_ddl
        ), f"{name} has the columns {schema_ddl}"
        return result_df.toArrow()
