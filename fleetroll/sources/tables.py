"""Plain Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new numbered directory and is committed by creating its marker file. Files are never
overwritten or deleted, so readers always see the last committed state. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fleetroll.functions.names import named
from fleetroll.operators.joins import left_join
from fleetroll.sources.files import HadoopPath

_COMMIT_MARKER = "_FINISHED"
_LOAD_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|added)-(?P<name>[\w.-]*)"
)

_VERSION = "_version"
_TOMBSTONE = "_removed"


class Load(NamedTuple):
    """A single write to a table: ``full`` supersedes all earlier loads, and ``added`` appends to them."""

    number: int
    kind: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.name}"


class ParquetTable:
    """A table with atomic appends and overwrites. Named loads are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return bool(self.loads())

    def has_load(self, load_name: str) -> bool:
        return any(load.name == load_name for load in self.loads())

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        markers = HadoopPath(
            self.spark, f"{self.path}/[0-9]*/{_COMMIT_MARKER}"
        ).matches()
        return _parse_loads(
            [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        )

    def current_loads(self) -> list[Load]:
        """Return the loads in the current snapshot. Data files from older loads are no longer read."""
        loads = self.loads()
        last_full_index = max(
            (index for index, load in enumerate(loads) if load.kind == "full"),
            default=0,
        )
        return loads[last_full_index:]

    def schema(self) -> StructType:
        """Return the schema stored in the latest commit marker, or an empty schema before the first load."""
        markers = [
            f"{self.path}/{load.folder}/{_COMMIT_MARKER}" for load in self.loads()
        ]
        if not markers:
            return StructType()
        return StructType.fromJson(
            json.loads(HadoopPath(self.spark, markers[-1]).read_text())
        )

    def read(self, loads: Sequence[Load] = ()) -> DataFrame:
        """Read the current snapshot, or only the given ``loads``. Later loads do not affect the returned DataFrame."""
        folders = [
            f"{self.path}/{load.folder}" for load in loads or self.current_loads()
        ]
        if not folders:
            raise FileNotFoundError(f"No finished load in {self.path}")
        return self.spark.read.schema(self.schema()).parquet(*folders)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` before the first load."""
        return self.read() if self.exists() else template_df.limit(0)

    def replace(self, df: DataFrame, load_name: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not (load_name and self.has_load(load_name)):
            self._write(df, "full", load_name, df.schema)

    def append(self, df: DataFrame, load_name: str = "") -> None:
        """Append rows, creating the table if it does not exist.

        New columns are added to the schema. If a column's incoming and stored types differ, both are cast
        to a common type. The table is rewritten only when a stored type must be widened.
        """
        if load_name and self.has_load(load_name):
            return
        stored_schema = self.schema()
        schema = merge_schemas(stored_schema, df.schema)
        if is_read_compatible(stored_schema, schema):
            self._write(cast_to_schema(df, schema), "added", load_name, schema)
        else:
            widened_df = cast_to_schema(self.read(), schema).unionByName(
                cast_to_schema(df, schema), allowMissingColumns=True
            )
            self._write(widened_df, "full", load_name, schema)

    def compact(self) -> None:
        """Compact the current loads into a single load."""
        self.replace(self.read())

    def _write(
        self, df: DataFrame, kind: str, load_name: str, schema: StructType
    ) -> None:
        attempted_loads = _parse_loads(
            HadoopPath(self.spark, f"{self.path}/*").matches()
        )
        load = Load(
            attempted_loads[-1].number + 1 if attempted_loads else 1, kind, load_name
        )
        if not _LOAD_FOLDER_PATTERN.fullmatch(load.folder):
            raise ValueError(
                f"A load name may hold only letters, digits, '.', '-' and '_', not {load_name!r}"
            )
        folder = f"{self.path}/{load.folder}"
        df.write.parquet(folder)
        HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").publish_text(schema.json())


class UpsertTable:
    """A merge-on-read table in which each load writes only the rows for the keys it replaces.

    Reads return each key's rows from the latest load containing that key. The table is compacted after
    ``compact_after`` loads to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 24,
    ):
        self._table = ParquetTable(spark, path)
        self._keys = list(keys)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self._table.exists()

    def has_load(self, load_name: str) -> bool:
        return self._table.has_load(load_name)

    def read(self) -> DataFrame:
        loads = self._table.current_loads()
        df = self._table.read(loads)
        if incremental_loads := loads[1:]:
            latest_versions_df = (
                self._table.read(incremental_loads)
                .groupBy(*self._keys)
                .agg(F.max(_VERSION).alias("_newest"))
            )
            df = left_join(df, latest_versions_df, self._keys).where(
                col(_VERSION) == zeroifnull("_newest")
            )
        return df.where(~col(_TOMBSTONE)).drop(_VERSION, _TOMBSTONE, "_newest")

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` before the first load."""
        return self.read() if self.exists() else template_df.limit(0)

    def upsert(
        self, df: DataFrame, load_name: str = "", cleared: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows for each key in ``df``, and delete keys that appear only in ``cleared``."""
        if load_name and self.has_load(load_name):
            return
        stored_schema = self._table.schema()
        schema = merge_schemas(stored_schema, df.schema)
        # Widening a column rewrites the table as a single load, which must contain only current rows.
        if (
            not is_read_compatible(stored_schema, schema)
            or len(self._table.current_loads()) >= self._compact_after
        ):
            self._rewrite(cast_to_schema(self.read(), schema))
        version = len(self._table.current_loads())
        changes_df = df.withColumn(_TOMBSTONE, lit(False))
        if cleared is not None and version > 0:
            tombstones_df = (
                cleared.select(*self._keys).distinct().withColumn(_TOMBSTONE, lit(True))
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.append(self._stamped(changes_df, version), load_name)

    def compact(self) -> None:
        """Compact the current loads into a single load, dropping superseded rows and tombstones."""
        self._rewrite(self.read())

    def _rewrite(self, df: DataFrame) -> None:
        self._table.replace(self._stamped(df.withColumn(_TOMBSTONE, lit(False)), 0))

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.select(
            "*", lit(version).alias(_VERSION, metadata={"keys": self._keys})
        )


def open_table(spark: SparkSession, path: str) -> ParquetTable | UpsertTable:
    """Open ``path`` as an :class:`UpsertTable` if it was written with keys, otherwise as a :class:`ParquetTable`."""
    table = ParquetTable(spark, path)
    schema = table.schema()
    return (
        UpsertTable(spark, path, schema[_VERSION].metadata["keys"])
        if _VERSION in schema.names
        else table
    )


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's loads into one so that reads open fewer files."""
    open_table(spark, table).compact()


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def merge_schemas(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Merge two schemas, placing new columns after the stored ones and widening types that differ."""
    fields_by_name = {field.name: field for field in stored_schema}
    for field in incoming_schema:
        fields_by_name[field.name] = _widen_field(
            fields_by_name.get(field.name, field), field
        )
    return StructType(list(fields_by_name.values()))


def is_read_compatible(stored_schema: StructType, schema: StructType) -> bool:
    """Return whether the stored files can be read with ``schema`` without being rewritten."""
    return all(field == schema[field.name] for field in stored_schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column of ``df`` to its type in ``schema``, which may contain additional columns."""
    mismatched_columns = [
        field.name
        for field in df.schema
        if field.simpleString() != schema[field.name].simpleString()
    ]
    return df.withColumns(
        {name: named(name).cast(schema[name].dataType) for name in mismatched_columns}
    )


def _parse_loads(folders: Sequence[str]) -> list[Load]:
    matches = (
        _LOAD_FOLDER_PATTERN.fullmatch(folder.rsplit("/", 1)[-1]) for folder in folders
    )
    return sorted(
        Load(int(match["number"]), match["kind"], match["name"])
        for match in matches
        if match
    )


def _widen_field(stored_field: StructField, incoming_field: StructField) -> StructField:
    dtypes = stored_field.dataType, incoming_field.dataType
    if stored_field.simpleString() == incoming_field.simpleString():
        return stored_field
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        common_type = LongType()
    elif all(isinstance(dtype, DecimalType) for dtype in dtypes):
        common_type = DecimalType(38, max(dtype.scale for dtype in dtypes))
    else:
        common_type = (
            DoubleType()
            if all(isinstance(dtype, NumericType) for dtype in dtypes)
            else StringType()
        )
    return (
        stored_field
        if common_type == stored_field.dataType
        else StructField(stored_field.name, common_type)
    )
