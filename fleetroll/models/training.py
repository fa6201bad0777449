"""Shared training utilities: holdout splitting, feature preparation and metrics reporting."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from fleetroll.functions.text import normalize_name
from fleetroll.operators.aggregates import group_count
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.sources.tables import overwrite_table
from fleetroll.workspace import materialize

logger = logging.getLogger(__name__)

HELD_OUT_PERCENT = 20

# Categorical values are hashed into this many buckets, so none is dropped regardless of cardinality.
_NUM_HASH_FEATURES = 1 << 14

_NUMBER_PREFIX = "_number_"
_TOKENS_COLUMN = "_tokens"


def is_in_holdout(*keys: Column | str) -> Column:
    """Return a deterministic, hash-based predicate that selects about :data:`HELD_OUT_PERCENT` percent of keys."""
    return pmod(xxhash64(*keys), lit(100)) < HELD_OUT_PERCENT


def assign_holdout(
    df: DataFrame,
    label_col: str,
    group_col: str,
    id_col: str,
    max_group_share: float = 0.02,
) -> DataFrame:
    """Materialize ``df`` and flag a subset of the rows with a non-null ``label_col`` as ``held_out``.

    Rows are split by ``group_col`` to prevent data leakage. A multi-row group with more than ``max_group_share``
    of the labelled rows always stays in the training set, as it would otherwise skew the split.
    So does the group with the lowest hash, which ensures that some labelled rows remain for training.
    """
    df = materialize(ensure_parallelism(df))
    labelled_df = df.dropna(subset=label_col)
    split_keys = (group_col, when(isnull(group_col), col(id_col)))
    num_labelled, min_hash = labelled_df.agg(
        count("*"), F.min(xxhash64(*split_keys))
    ).first()
    # Safe to collect: fewer than 1 / max_group_share groups can be this large.
    large_groups_df = group_count(labelled_df, [group_col], "size").where(
        col("size") > max(num_labelled * max_group_share, 1)
    )
    is_small_group = isnull(group_col) | ~col(group_col).isin(
        [row[group_col] for row in large_groups_df.collect()]
    )
    is_sampled = is_in_holdout(*split_keys) & (xxhash64(*split_keys) != lit(min_hash))
    return df.withColumn("held_out", isnotnull(label_col) & is_small_group & is_sampled)


def get_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return df.where(isnotnull(label_col) & ~col("held_out"))


def with_features(
    df: DataFrame, numeric_features: Sequence[Column], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add the feature columns used by :func:`fit_and_predict`.

    No rows are dropped: numeric nulls become 0 with a missing indicator, and categorical nulls form their own category.
    """
    features = {
        _TOKENS_COLUMN: array(
            *(
                concat_ws("=", lit(name), normalize_name(name))
                for name in categorical_cols
            )
        )
    }
    for i, expr in enumerate(numeric_features):
        features[f"{_NUMBER_PREFIX}{i}"] = zeroifnull(expr).cast("double")
        features[f"{_NUMBER_PREFIX}{i}_missing"] = expr.isNull().cast("double")
    return df.withColumns(features)


def fit_and_predict(
    estimator: Estimator, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Fit ``estimator`` on the features and ``label`` of ``train_df``, and add its predictions to ``df``."""
    numeric_cols = [
        column for column in df.columns if column.startswith(_NUMBER_PREFIX)
    ]
    stages = [
        HashingTF(
            inputCol=_TOKENS_COLUMN,
            outputCol="_categories",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "_categories"], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df).transform(df)


def publish_predictions(
    predictions_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame], target: str
) -> DataFrame:
    """Write the predictions, report the holdout metrics from ``evaluate``, and return the saved table."""
    saved_df = overwrite_table(predictions_df, f"{target}/rows")
    report(evaluate(saved_df), f"{target}/quality")
    return saved_df


def report(summary_df: DataFrame, path: str) -> None:
    """Write a small model summary table to ``path`` and log its rows."""
    logger.info(
        "%s: %s",
        path,
        [row.asDict() for row in overwrite_table(summary_df, path).collect()],
    )
