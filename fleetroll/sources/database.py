"""Read and write SQL database tables from the executors over JDBC."""

import os
import uuid
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, coalesce, count, length, lit

from fleetroll.functions.names import named, quoted
from fleetroll.operators.profiling import VARCHAR, VARCHAR_LENGTH
from fleetroll.workspace import new_scratch_path

URL_SETTING = "spark.fleetroll.database.url"

_STAGING_ATTEMPTS = 3


class DatabaseTable:
    """A JDBC table with atomic appends and parallel reads."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.properties = dict(properties or {})
        self.connections = connections

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. If the table does not exist, create it with column types that fit the data.

        Tasks commit independently, and one retried after executor loss may commit twice. Rows are therefore
        written to a staging table, then copied to the target in a single statement once the row count matches.
        """
        row_count, column_types = self._profile(df)
        self._write(df.limit(0), self.name, column_types)
        columns = ", ".join(map(self._identifier, df.columns))
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
            self._write(df.limit(0), staging_table, column_types)
            try:
                self._write(df, staging_table)
                if (
                    self._first_row(f"SELECT COUNT(*) AS staged FROM {staging_table}")[
                        0
                    ]
                    == row_count
                ):
                    self._execute(
                        f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {row_count} rows for {self.name}, which is unchanged."
        )

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the full table, range-partitioned on ``split_by`` or, by default, the first integer column.

        The first and last ranges are unbounded and the first includes nulls, so each row is read exactly once.
        """
        unpartitioned_df = self.spark.read.jdbc(
            self.url, self.name, properties=self.properties
        )
        split_by = split_by or next(
            (
                name
                for name, dtype in unpartitioned_df.dtypes
                if dtype in ("int", "bigint")
            ),
            None,
        )
        if split_by is None:
            return unpartitioned_df
        column = self._identifier(split_by)
        bounds = self._first_row(
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}"
        )
        lower_bound, upper_bound = (bound or 0 for bound in bounds)
        return self.spark.read.jdbc(
            self.url,
            self.name,
            split_by,
            lower_bound,
            upper_bound,
            self.connections,
            properties=self.properties,
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, first creating an empty one that fits ``template_df`` if it does not exist."""
        _, column_types = self._profile(template_df)
        self._write(template_df.limit(0), self.name, column_types)
        return self.read()

    def _profile(self, df: DataFrame) -> tuple[int, str]:
        """Return the row count and DDL for the string columns that fit VARCHAR. The rest use unbounded text."""
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
        allows_null = lit(not self.url.startswith("jdbc:derby"))
        length_checks = [
            bool_and(coalesce(length(named(column)) <= VARCHAR_LENGTH, allows_null))
            for column in string_columns
        ]
        row_count, *fits_varchar = df.agg(count("*"), *length_checks).first()
        return row_count, ", ".join(
            f"{quoted(name)} {VARCHAR}"
            for name, fits in zip(string_columns, fits_varchar)
            if fits
        )

    def _write(self, df: DataFrame, table: str, column_types: str = "") -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode="append", properties=self.properties)

    def _first_row(self, query: str) -> Row:
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self.properties
        ).first()

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _identifier(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the session's configured JDBC URL, falling back to a new embedded Derby database in local mode.

    An embedded database is not visible to other processes, so a cluster must configure an external one.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    scratch_uri = urlsplit(new_scratch_path(spark, "database"), scheme="file")
    storage = "directory" if scratch_uri.scheme == "file" else "memory"
    return f"jdbc:derby:{storage}:{scratch_uri.path};create=true"
