"""Impute missing lengths and fees with log-linear regression."""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from fleetroll.functions.dates import build_year
from fleetroll.functions.numbers import positive_or_null, to_number
from fleetroll.functions.text import strip
from fleetroll.models.training import (
    fit_and_predict,
    publish_predictions,
    get_training_rows,
    assign_holdout,
    with_features,
)


def impute_lengths(ship_register: DataFrame, target: str) -> DataFrame:
    """Predict each vessel's length from its tonnage, type and age, and impute missing lengths."""
    vessels_df = ship_register.groupBy("imo_no").agg(
        F.max(positive_or_null(col("lbp"))).alias("known_lbp"),
        F.max(positive_or_null(col("gt"))).alias("gt"),
        F.max(positive_or_null(col("dwt"))).alias("dwt"),
        F.min(build_year(col("dob"))).alias("build_year"),
        F.min("type_detail").alias("type_detail"),
        F.min("glimo").alias("glimo"),
    )
    numeric_features = [
        log("gt"),
        log(col("dwt") / col("gt")),
        col("build_year") - 2000,
    ]
    features_df = with_features(
        vessels_df.dropna(subset="gt"), numeric_features, ["type_detail"]
    )
    return _impute(
        assign_holdout(features_df, "known_lbp", "glimo", "imo_no"),
        "imo_no",
        "lbp",
        target,
    )


def estimate_fees(sheet_rows: DataFrame, target: str) -> DataFrame:
    """Predict each sheet row's fee from type, class, region and size, and impute missing fees."""
    fee, tonnage, length = (
        positive_or_null(to_number(strip(column)))
        for column in ("approx_enrol_fee", "gt", "lbp")
    )
    categorical_cols = ["ship_type_profile_main", "classgroup", "lr_region"]
    ships_df = sheet_rows.select(
        "row_id", "imo_no", "gt", "lbp", *categorical_cols, fee.alias("known_fee")
    )
    features_df = with_features(ships_df, [log(tonnage), log(length)], categorical_cols)
    return _impute(
        assign_holdout(features_df, "known_fee", "imo_no", "row_id"),
        "row_id",
        "fee",
        target,
    )


def _impute(df: DataFrame, key_col: str, measure: str, target: str) -> DataFrame:
    """Impute ``measure``. Predictions are clipped to the training range, and are null only without training data."""
    known = f"known_{measure}"
    predicted = f"predicted_{measure}"
    train_df = get_training_rows(df, known).withColumn("label", log(known))
    min_value, max_value = train_df.agg(F.min(known), F.max(known)).first()
    if min_value == max_value:
        prediction = lit(min_value).cast("double")
    else:
        df = fit_and_predict(
            LinearRegression(solver="l-bfgs", regParam=1e-4, maxIter=40), train_df, df
        )
        prediction = least(greatest(exp("prediction"), lit(min_value)), lit(max_value))
    imputed = coalesce(known, prediction).alias(f"filled_{measure}")
    predictions_df = df.select(
        key_col, known, "held_out", prediction.alias(predicted), imputed
    )
    return publish_predictions(
        predictions_df, partial(_evaluate, known, predicted), target
    )


def _evaluate(known: str, predicted: str, estimates: DataFrame) -> DataFrame:
    train_median = (
        get_training_rows(estimates, known)
        .agg(percentile_approx(known, 0.5))
        .first()[0]
    )
    return estimates.where("held_out").agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col(known) - col(predicted))).alias("mean_absolute_error"),
        avg(F.abs(col(known) - lit(train_median))).alias("median_guess_error"),
    )
