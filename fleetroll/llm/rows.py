"""Helpers for assigning unique row keys, checkpointing DataFrames and joining results back to their input rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from fleetroll.functions.names import make_names_unique
from fleetroll.session import session_settings
from fleetroll.workspace import materialize

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process 1 MB of text at a time. Larger batches would only waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_MAX_BROADCAST_KEYS = 4_000_000


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. Spark cleans up its shuffle files immediately."""
    with session_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a checkpointed table of row keys and add a broadcast hint if it is small. Otherwise joins will shuffle."""
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return make_names_unique([*df.columns, base_name])[-1]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "result")
    nested = df.withColumn(temp_col, struct)
    return nested.withColumns(
        {name: col(temp_col)[name] for name in nested.schema[temp_col].dataType.names}
    ).drop(temp_col)


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with a unique integer key per row, increasing in id order."""

    rows: DataFrame
    key: str

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
    ) -> KeyedRows:
        """Assign row keys, reusing the ids if they are unique, non-null integers.

        Otherwise, generate surrogate keys ordered by id and content, nulls last, and checkpoint the result.
        Duplicate rows therefore count as separate documents.
        """
        key_col = unused_column_name(df, "row_key")
        ambiguous_ids = (
            df.groupBy(id_col).count().where(isnull(id_col) | (col("count") > 1))
        )
        if (
            isinstance(df.schema[id_col].dataType, IntegralType)
            and ambiguous_ids.isEmpty()
        ):
            return cls(df.withColumn(key_col, col(id_col).cast("long")), key_col)
        # Break ties by input partition id so the sort can split a long run of identical rows across partitions.
        ordered = df.withColumn(key_col, spark_partition_id()).orderBy(
            asc_nulls_last(id_col), asc_nulls_last(content_col), key_col
        )
        return cls(
            checkpoint_to_storage(
                ordered.withColumn(key_col, monotonically_increasing_id())
            ),
            key_col,
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the row key as ``key``, followed by the given columns."""
        return self.rows.select(col(self.key).alias("key"), *columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which must have at most one row per ``key``. Unmatched rows get nulls."""
        results = results.withColumnRenamed("key", self.key)
        result_cols = [name for name in results.columns if name != self.key]
        return (
            self.rows.drop(*result_cols).join(results, self.key, "left").drop(self.key)
        )
