"""Column type inference based on a full scan of the data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode

from fleetroll.functions.labels import first_matching_label
from fleetroll.functions.names import named
from fleetroll.functions.numbers import to_int, to_number

VARCHAR_LENGTH = 255
VARCHAR = f"VARCHAR({VARCHAR_LENGTH})"

_SPARK_TYPES = {"INT": "int", "FLOAT": "double"}


def profile_column_types(df: DataFrame) -> DataFrame:
    """Return one row per column with the narrowest SQL type that fits all its values, and the supporting counts."""
    values = array(*(named(column).cast("string") for column in df.columns))
    cells = df.select(posexplode(values).alias("place", "cell"))
    # Add one null cell per column so that the columns of an empty table still appear in the profile.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("place")
    cell = col("cell")
    counts = (
        cells.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            count(cell).alias("filled"),
            count(to_int(cell)).alias("int_values"),
            count(to_number(cell)).alias("number_values"),
            F.max(length(cell)).cast("bigint").alias("max_length"),
        )
    )
    non_null_count = col("filled")
    type_conditions = {
        "TEXT": (non_null_count == 0) | (col("max_length") > VARCHAR_LENGTH),
        "INT": col("int_values") == non_null_count,
        "FLOAT": col("number_values") == non_null_count,
    }
    return counts.select(
        get(lit(df.columns), col("place").cast("int")).alias("column_name"),
        first_matching_label(type_conditions, VARCHAR).alias("sql_type"),
        "filled",
        "int_values",
        "number_values",
        "max_length",
    )


def narrow_types(df: DataFrame, keep_text: Iterable[str] = ()) -> DataFrame:
    """Cast string columns that contain only numbers to a numeric type, except those in ``keep_text``."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"} - set(
        keep_text
    )
    inferred_types = (
        profile_column_types(df).select("column_name", "sql_type").collect()
    )
    return df.withColumns(
        {
            name: named(name).cast(_SPARK_TYPES[sql_type])
            for name, sql_type in inferred_types
            if name in string_columns and sql_type in _SPARK_TYPES
        }
    )
