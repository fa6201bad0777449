"""Predict the reporting type from size, for ships whose detailed type is missing from the lookup table."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    log,
    struct,
    trim,
    when,
)

from fleetroll.functions.numbers import positive_or_null
from fleetroll.models.training import (
    publish_predictions,
    get_training_rows,
    assign_holdout,
)
from fleetroll.operators.joins import left_join


def classify_ship_types(
    ship_register: DataFrame, ship_types: DataFrame, target: str
) -> DataFrame:
    """Predict each vessel's reporting type from its length, gross tonnage and deadweight, where all are valid."""
    vessels_df = assign_holdout(
        _build_vessel_features(ship_register, ship_types),
        "known_type",
        "glimo",
        "imo_no",
    )
    # Bulk, slenderness and carrying capacity are nearly independent within a type, as naive Bayes assumes.
    features = {
        "bulk": log("size.gt"),
        "slenderness": log("size.lbp") - log("size.gt") / 3,
        "capacity": log("size.dwt") - log("size.gt"),
    }
    predictions_df = _predict(vessels_df.withColumns(features), list(features))
    output_cols = "imo_no", "known_type", "held_out", "predicted_type", "confidence"
    return publish_predictions(predictions_df.select(*output_cols), _evaluate, target)


def _build_vessel_features(
    ship_register: DataFrame, ship_types: DataFrame
) -> DataFrame:
    labels_df = ship_types.dropna().withColumn("ship_type", trim("ship_type"))
    has_valid_size = (
        positive_or_null(col("lbp")).isNotNull() & (col("gt") > 0) & (col("dwt") > 0)
    )
    return (
        left_join(ship_register, labels_df, ["type_detail"])
        .groupBy("imo_no")
        .agg(
            when(F.min("ship_type") == F.max("ship_type"), F.min("ship_type")).alias(
                "known_type"
            ),
            F.min(when(has_valid_size, struct("lbp", "gt", "dwt"))).alias("size"),
            F.min("glimo").alias("glimo"),
        )
        .where(isnotnull("size"))
    )


def _predict(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    train_df = get_training_rows(df, "known_type")
    # Safe to collect: the number of classes is bounded by the manually maintained lookup table.
    class_counts = dict(
        train_df.groupBy("known_type")
        .count()
        .orderBy(desc("count"), "known_type")
        .collect()
    )
    labels = lit(list(class_counts)).cast("array<string>")
    sizes_differ = train_df.agg(F.min("size") != F.max("size")).first()[0]
    if len(class_counts) < 2 or not sizes_differ:
        majority_share = (
            max(class_counts.values()) / sum(class_counts.values())
            if class_counts
            else None
        )
        return df.withColumns(
            {
                "predicted_type": get(labels, 0),
                "confidence": lit(majority_share).cast("double"),
            }
        )

    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
    ]
    labelled_df = train_df.withColumn(
        "label", array_position(labels, col("known_type")) - 1
    )
    prediction_exprs = {
        "predicted_type": get(labels, col("prediction").cast("int")),
        "confidence": array_max(vector_to_array(col("probability"))),
    }
    return (
        Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(df)
        .withColumns(prediction_exprs)
    )


def _evaluate(predicted: DataFrame) -> DataFrame:
    num_correct = count_if(col("predicted_type") == col("known_type"))
    per_type_df = (
        predicted.where("held_out")
        .groupBy("known_type")
        .agg(count("*").alias("ships"), num_correct.alias("hits"))
    )
    return per_type_df.agg(
        F.sum("ships").alias("held_out_rows"),
        (F.sum("hits") / F.sum("ships")).alias("accuracy"),
        (F.max("ships") / F.sum("ships")).alias("commonest_share"),
    )
