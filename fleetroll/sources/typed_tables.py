"""Tables that accept string columns and store each as the narrowest type that fits all its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetroll.operators.profiling import narrow_types
from fleetroll.sources.database import DatabaseTable
from fleetroll.sources.tables import (
    ParquetTable,
    cast_to_schema,
    is_read_compatible,
    merge_schemas,
)


class TypedFolderTable:
    """A typed table at ``path``, derived from the raw string loads retained in its ``text`` subdirectory.

    When a later load widens a column, existing rows are recast from the raw strings. For example, ``007`` is
    restored when its column widens to string, whereas casting the stored number would give ``7``.
    """

    def __init__(self, spark: SparkSession, path: str, keep_text: Sequence[str] = ()):
        self.typed = ParquetTable(spark, path)
        self.text = ParquetTable(spark, f"{path}/text")
        self._keep_text = keep_text

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the raw strings, or return an empty DataFrame matching ``template_df`` before the first load."""
        return self.text.read_or_empty(template_df)

    def append(self, raw_df: DataFrame, load_name: str = "") -> None:
        """Append rows of raw strings. Named loads are idempotent."""
        self.text.append(raw_df, load_name)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending raw loads to the typed table, including any left by a failure between the two writes."""
        last_applied = max(
            (int(load.name) for load in self.typed.loads() if load.name.isdigit()),
            default=0,
        )
        pending_loads = [
            load for load in self.text.current_loads() if load.number > last_applied
        ]
        if not pending_loads:
            return
        if not last_applied and self.typed.exists():
            raise FileExistsError(
                f"{self.typed.path} holds rows whose text was not kept. Import into a new folder."
            )
        raw_df = self.text.read(pending_loads)
        stored_schema = self.typed.schema()
        load_name = str(pending_loads[-1].number)
        if raw_df.isEmpty():
            return
        schema = merge_schemas(
            stored_schema, narrow_types(raw_df, self._keep_text).schema
        )
        if (
            is_read_compatible(stored_schema, schema)
            and pending_loads[0].kind == "added"
        ):
            self.typed.append(cast_to_schema(raw_df, schema), load_name)
        else:
            self.typed.replace(cast_to_schema(self.text.read(), schema), load_name)


class TypedDatabaseTable:
    """A database table whose schema is inferred from the first load. The database rejects incompatible later loads."""

    def __init__(self, table: DatabaseTable, keep_text: Sequence[str] = ()):
        self._table, self._keep_text = table, keep_text

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, first creating an empty one with types inferred from ``template_df`` if it does not exist."""
        return self._table.read_or_empty(narrow_types(template_df, self._keep_text))

    def append(self, raw_df: DataFrame) -> None:
        """Append rows of raw strings. Values for string columns are written unchanged, even if they look numeric."""
        string_columns = [
            name
            for name, dtype in self.read_or_empty(raw_df).dtypes
            if dtype == "string"
        ]
        self._table.append(narrow_types(raw_df, [*self._keep_text, *string_columns]))
