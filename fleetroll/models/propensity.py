"""Enrolment propensity scoring for ranking sales leads."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log

from fleetroll.domain.enrolment import get_enrolled_vessels
from fleetroll.functions.dates import build_year
from fleetroll.functions.numbers import positive_or_null
from fleetroll.models.training import (
    fit_and_predict,
    publish_predictions,
    get_training_rows,
    assign_holdout,
    with_features,
)
from fleetroll.operators.joins import with_membership_flag

_CATEGORICAL_FEATURES = (
    "type_detail",
    "class1",
    "cob",
    "manager_country",
    "built_to_lr_class",
)


def score_propensity(
    ship_register: DataFrame, fleet_list: DataFrame, target: str
) -> DataFrame:
    """Estimate each vessel's probability of being enrolled from its type, class, size, age and countries."""
    vessels_df = ship_register.groupBy("imo_no").agg(
        *(F.min(column).alias(column) for column in (*_CATEGORICAL_FEATURES, "glimo")),
        F.max(positive_or_null(col("gt"))).alias("gt"),
        F.min(build_year(col("dob"))).alias("build_year"),
    )
    flagged_df = with_membership_flag(
        vessels_df, get_enrolled_vessels(fleet_list), ["imo_no"], "enrolled"
    )
    features_df = with_features(
        flagged_df, [log("gt"), col("build_year") - 2000], _CATEGORICAL_FEATURES
    )
    df = assign_holdout(
        features_df.withColumn("enrolled", col("enrolled") == "Y"),
        "enrolled",
        "glimo",
        "imo_no",
    )

    train_df = _with_label(get_training_rows(df, "enrolled"))
    enrolment_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if 0 < enrolment_rate < 1:
        df = fit_and_predict(
            LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4), train_df, df
        )
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit(enrolment_rate)
    return publish_predictions(
        df.select("imo_no", "enrolled", "held_out", score.alias("score")),
        _evaluate,
        target,
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", col("enrolled").cast("double"))


def _evaluate(scored: DataFrame) -> DataFrame:
    holdout_df = _with_label(scored.where("held_out"))
    return holdout_df.agg(
        count("*").alias("held_out_rows"),
        avg("label").alias("enrolled_share"),
        avg("score").alias("mean_score"),
        lit(
            BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
        ).alias("area_under_roc"),
    )
