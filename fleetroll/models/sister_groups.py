"""Infer missing sister groups with probabilistic record linkage."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    regexp_extract,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetroll.functions.dates import to_month_index
from fleetroll.functions.numbers import positive_or_null
from fleetroll.functions.text import normalize_name
from fleetroll.models.training import is_in_holdout, publish_predictions
from fleetroll.operators.aggregates import count_occurrences, last_per_key
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.joins import join_on, left_join, with_membership_flag
from fleetroll.operators.neighbours import sorted_neighbourhood_pairs
from fleetroll.workspace import materialize

MIN_CONFIDENCE = 0.5

_NAME_COLUMNS = {
    "builder": "ship_builder",
    "type": "type_detail",
    "manager": "manager_name",
}
# Per feature, the absolute differences that separate agreement levels. Sizes are log-transformed.
_SIZE_DIFF_THRESHOLDS = (0.0, 0.003, 0.01, 0.03, 0.1)
_DIFF_THRESHOLDS = {
    "lbp": _SIZE_DIFF_THRESHOLDS,
    "gt": _SIZE_DIFF_THRESHOLDS,
    "dwt": _SIZE_DIFF_THRESHOLDS,
    "month": (3, 9, 24, 60),
    "yard": (0, 1, 3, 10, 50),
}
_FEATURES = (*_NAME_COLUMNS, *_DIFF_THRESHOLDS)
# Sister ships sort next to each other in at least one pass, even if any one value is missing or wrong.
# Each pass is (blocking keys, sort keys).
_BLOCKING_PASSES = (
    (("type",), ("lbp", "dwt")),
    (("builder",), ("gt", "month")),
    (("manager", "type"), ("month", "yard")),
)


def infer_sister_groups(
    ship_register: DataFrame, target: str, reach: int = 2
) -> DataFrame:
    """Suggest the best match's sister group for each ungrouped or held-out vessel, or null if confidence is low.

    Each vessel is compared with its grouped neighbours over several sorted-neighbourhood passes, and each
    pair is reduced to a pattern of agreement levels. A logistic regression, trained on pairs of grouped
    vessels, estimates the match probability of each pattern.

    The search is approximate. Each pass compares a vessel with at least ``reach`` grouped vessels on either side,
    and the reported holdout recall shows how much a larger window could add.
    """
    vessels_df = materialize(_prepare_vessels(ensure_parallelism(ship_register)))
    pairs_df = materialize(_compare_candidate_pairs(vessels_df, reach))
    match_patterns_df = _score_patterns(pairs_df).where(
        col("confidence") >= MIN_CONFIDENCE
    )
    matches_df = join_on(pairs_df.where(isnull("label")), match_patterns_df, _FEATURES)
    suggestions_df = matches_df.select("imo_no", "suggested_glimo", "confidence")
    best_match_df = last_per_key(
        suggestions_df, ["imo_no"], ["confidence", "suggested_glimo"]
    )
    return publish_predictions(
        left_join(
            vessels_df.select("imo_no", "known_glimo", "held_out"),
            best_match_df,
            ["imo_no"],
        ),
        _evaluate,
        target,
    )


def _prepare_vessels(ship_register: DataFrame) -> DataFrame:
    features = {
        **{
            name: when(trim(column) != "", xxhash64(normalize_name(column)))
            for name, column in _NAME_COLUMNS.items()
        },
        **{
            column: log(positive_or_null(col(column)))
            for column in ("lbp", "gt", "dwt")
        },
        "month": to_month_index(col("dob")).cast("double"),
        "yard": regexp_extract("yard_no", "[0-9]+", 0)
        .try_cast("bigint")
        .cast("double"),
    }
    feature_struct = struct(
        *(F.min(expr).alias(name) for name, expr in features.items())
    )
    vessels_df = ship_register.groupBy("imo_no").agg(
        F.min("glimo").alias("known_glimo"), feature_struct.alias("traits")
    )
    is_held_out = isnotnull("known_glimo") & is_in_holdout("imo_no")
    return vessels_df.withColumns(
        {
            "held_out": is_held_out,
            "visible_glimo": when(~is_held_out, col("known_glimo")),
        }
    )


def _compare_candidate_pairs(vessels_df: DataFrame, reach: int) -> DataFrame:
    """Return candidate pairs with agreement levels, and a match ``label`` where both have a ``visible_glimo``."""
    left = col("traits")
    right = col("neighbour.traits")
    pass_keys = [
        struct(
            xxhash64(lit(pass_index), *(left[key] for key in blocking_keys)).alias(
                "block"
            ),
            left[first_sort_key].alias("first"),
            left[second_sort_key].alias("second"),
            xxhash64("imo_no").alias("lot"),
        )
        for pass_index, (blocking_keys, (first_sort_key, second_sort_key)) in enumerate(
            _BLOCKING_PASSES
        )
    ]
    blocked_df = vessels_df.select(
        "imo_no", "visible_glimo", "traits", inline(array(*pass_keys))
    )
    candidate = when(
        isnotnull("visible_glimo"), struct("imo_no", "visible_glimo", "traits")
    )
    pairs_df = sorted_neighbourhood_pairs(
        blocked_df, ["block"], ["first", "second", "lot"], candidate, lit(True), reach
    )

    def compute_agreement_level(feature: str) -> Column:
        """Return 0 if either value is null, 1 for an exact match, and higher levels for larger differences."""
        if feature in _NAME_COLUMNS:
            return zeroifnull(1 + (left[feature] != right[feature]).cast("int"))
        return zeroifnull(
            1
            + sum(
                (F.abs(left[feature] - right[feature]) > threshold).cast("int")
                for threshold in _DIFF_THRESHOLDS[feature]
            )
        )

    # Labelled pairs are only used as training examples, so their identifiers are not stored.
    needs_group = isnull("visible_glimo")
    return pairs_df.where(col("imo_no") != col("neighbour.imo_no")).select(
        when(needs_group, col("imo_no")).alias("imo_no"),
        when(needs_group, col("neighbour.visible_glimo")).alias("suggested_glimo"),
        (col("visible_glimo") == col("neighbour.visible_glimo"))
        .cast("double")
        .alias("label"),
        *(compute_agreement_level(feature).alias(feature) for feature in _FEATURES),
    )


def _score_patterns(pairs_df: DataFrame) -> DataFrame:
    """Predict a ``confidence`` for each unlabelled pattern. The agreement levels bound the number of patterns."""
    patterns_df = materialize(count_occurrences(pairs_df.select(*_FEATURES, "label")))
    train_df = patterns_df.dropna(subset="label")
    unlabelled_df = patterns_df.where(isnull("label"))
    if train_df.select("label").distinct().count() < 2:
        # Training needs both classes. Return zero confidence so that no group is suggested.
        return unlabelled_df.select(*_FEATURES, lit(0.0).alias("confidence"))
    encoded_cols = [f"{feature}_level" for feature in _FEATURES]
    stages = [
        OneHotEncoder(
            inputCols=list(_FEATURES), outputCols=encoded_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
        LogisticRegression(weightCol="copies", regParam=1e-3, maxIter=20, tol=1e-4),
    ]
    scored_df = Pipeline(stages=stages).fit(train_df).transform(unlabelled_df)
    return scored_df.select(
        *_FEATURES, vector_to_array(col("probability"))[1].alias("confidence")
    )


def _evaluate(suggested: DataFrame) -> DataFrame:
    train_df = suggested.where(isnotnull("known_glimo") & ~col("held_out"))
    holdout_df = with_membership_flag(
        suggested.where("held_out"), train_df, ["known_glimo"], "has_visible_sister"
    )
    num_correct = count_if(col("suggested_glimo") == col("known_glimo"))
    return holdout_df.agg(
        count("*").alias("held_out_rows"),
        try_divide(num_correct, count("suggested_glimo")).alias("precision"),
        try_divide(num_correct, count_if(col("has_visible_sister") == "Y")).alias(
            "recall"
        ),
    )
