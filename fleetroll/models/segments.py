"""Cluster managers into sales segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    log10,
    posexplode,
    sqrt,
    transform,
)

from fleetroll.functions.predicates import is_enrolled, is_japan_built, is_own_class
from fleetroll.models.training import report
from fleetroll.operators.aggregates import count_occurrences
from fleetroll.sources.tables import overwrite_table
from fleetroll.workspace import materialize

_FEATURES = ("log_size", "lr_share", "csi_share", "japan_share")


def segment_managers(
    office_detail: DataFrame, target: str, segments: int = 6
) -> DataFrame:
    """Cluster managers by fleet size and by their own-class, enrolled and Japan-built shares."""
    managers_df = materialize(_build_manager_features(office_detail))
    centres = lit(_fit_centres(managers_df, segments)).cast("array<array<double>>")

    single_row_df = office_detail.sparkSession.range(1, numPartitions=1)
    centres_df = single_row_df.select(posexplode(centres).alias("segment", "centre"))
    coordinates = (
        col("centre")[i].alias(feature) for i, feature in enumerate(_FEATURES)
    )
    report(centres_df.select("segment", *coordinates), f"{target}/centres")

    min_distance = array_min("distances")
    segmented_df = managers_df.withColumn(
        "distances", transform(centres, _distance_to)
    ).select(
        *managers_df.columns,
        (array_position("distances", min_distance) - 1).cast("int").alias("segment"),
        min_distance.alias("centre_distance"),
    )
    return overwrite_table(segmented_df, f"{target}/rows")


def _build_manager_features(office_detail: DataFrame) -> DataFrame:
    ship_count = count("*")
    return (
        office_detail.dropna(subset="manager_name")
        .groupBy("manager_name")
        .agg(
            log10(ship_count).alias("log_size"),
            (count_if(is_own_class()) / ship_count).alias("lr_share"),
            (count_if(is_enrolled()) / ship_count).alias("csi_share"),
            (count_if(is_japan_built()) / ship_count).alias("japan_share"),
        )
    )


def _fit_centres(managers_df: DataFrame, segments: int) -> list[list[float]]:
    # Small fleets often have identical features, so fit on distinct points weighted by frequency.
    distinct_points_df = materialize(
        count_occurrences(managers_df.select(array(*_FEATURES).alias("point")))
    )
    head_rows = distinct_points_df.take(segments + 1)
    if len(head_rows) <= segments:
        return sorted(row.point for row in head_rows)
    train_df = distinct_points_df.withColumn("features", array_to_vector(col("point")))
    model = KMeans(k=segments, weightCol="copies", seed=1, maxIter=40).fit(train_df)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _distance_to(centre: Column) -> Column:
    return sqrt(
        sum((col(feature) - centre[i]) ** 2 for i, feature in enumerate(_FEATURES))
    )
