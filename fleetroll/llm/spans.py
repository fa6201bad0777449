"""Operations on word spans within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent (key, start, stop) spans into one (key, covered, spans) row per key."""
    window = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("opens", coalesce(col("start") > previous_max_stop, lit(True)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return merged.groupBy("key").agg(
        F.sum(col("stop") - col("start")).alias("covered"),
        sort_array(collect_list(struct("start", "stop"))).alias("spans"),
    )
