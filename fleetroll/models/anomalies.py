"""Rank register rows by anomaly score for manual review."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from fleetroll.functions.dates import to_month_index, is_year_month
from fleetroll.functions.numbers import is_finite, positive_or_null
from fleetroll.functions.text import normalize_name
from fleetroll.operators.aggregates import count_occurrences
from fleetroll.operators.joins import left_join
from fleetroll.operators.ordered import RangePartitionedWindow
from fleetroll.workspace import materialize

DISPLAY_COLUMNS = (
    "imo_no",
    "ship_name",
    "type_detail",
    "glimo",
    "lbp",
    "gt",
    "dwt",
    "dob",
)

# Scores are in standard deviations. Invalid values get these fixed scores.
IMPOSSIBLE_SIZE_SCORE = 20.0
INVALID_DATE_SCORE = 5.0

# Per measure, the minimum standard deviation within a type and the assumed one within a sister group.
# Sizes are log-transformed, so 0.05 is about five percent; the build date is in months.
_TYPE_SPREADS = {
    "tonnage": 0.2,
    "build_date": 60.0,
    "length_to_tonnage": 0.03,
    "length_to_deadweight": 0.03,
    "deadweight_to_tonnage": 0.05,
}
_SISTER_SPREADS = {
    "length": 0.05,
    "tonnage": 0.1,
    "deadweight": 0.1,
    "build_date": 36.0,
}
_MIN_ROWS_PER_TYPE = 20
_MIN_SISTERS = 3
_IQR_PER_STDDEV = 1.349


def score_anomalies(ship_register: DataFrame) -> DataFrame:
    """Return each distinct set of vessel measurements with its highest anomaly score, reason and review rank.

    Scores are based on medians and quartiles, which are robust to the outliers being detected.
    Missing values are not treated as anomalies.
    """
    log_length, log_tonnage, log_deadweight = (
        log(positive_or_null(col(column))) for column in ("lbp", "gt", "dwt")
    )
    measures = {
        "type": normalize_name("type_detail"),
        "length": log_length,
        "tonnage": log_tonnage,
        "deadweight": log_deadweight,
        "length_to_tonnage": log_length - log_tonnage / 3,
        "length_to_deadweight": log_length - log_deadweight / 3,
        "deadweight_to_tonnage": log_deadweight - log_tonnage,
        "build_date": to_month_index(col("dob")),
    }
    measures_df = materialize(
        count_occurrences(
            ship_register.select(*DISPLAY_COLUMNS), "register_rows"
        ).withColumns(measures)
    )
    type_stats_df = materialize(
        _compute_quartiles(measures_df, "type", _TYPE_SPREADS, _MIN_ROWS_PER_TYPE)
    )
    sister_stats_df = _compute_quartiles(
        measures_df, "glimo", _SISTER_SPREADS, _MIN_SISTERS
    )
    joined_df = left_join(
        left_join(measures_df, type_stats_df, ["type"]), sister_stats_df, ["glimo"]
    )

    score_structs = [
        struct(zeroifnull(score).alias("score"), lit(reason).alias("reason"))
        for reason, score in _scores_by_reason().items()
    ]
    scored_df = joined_df.withColumn("worst", greatest(*score_structs)).select(
        *DISPLAY_COLUMNS,
        "register_rows",
        col("worst.score").alias("anomaly_score"),
        when(col("worst.score") > 0, col("worst.reason")).alias("main_reason"),
        (-col("worst.score")).alias("by_score"),
    )
    return (
        RangePartitionedWindow.of(scored_df, [], ["by_score", *DISPLAY_COLUMNS])
        .numbered("review_rank")
        .rows.drop("by_score")
    )


def _compute_quartiles(
    df: DataFrame, group_col: str, measures: Iterable[str], min_rows: int
) -> DataFrame:
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75], 1_000).alias(name)
        for name in measures
    )
    agg_exprs = struct(*quartiles).alias(f"by_{group_col}"), count("*").alias(
        "group_rows"
    )
    stats_df = df.dropna(subset=group_col).groupBy(group_col).agg(*agg_exprs)
    return stats_df.where(col("group_rows") >= min_rows).drop("group_rows")


def _type_robust_z_score(measure: str) -> Column:
    q1, median, q3 = (col("by_type")[measure][i] for i in range(3))
    robust_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_TYPE_SPREADS[measure]))
    return F.abs(col(measure) - median) / robust_stddev


def _scores_by_reason() -> dict[str, Column]:
    scores = {
        f"{name}_unlike_type": _type_robust_z_score(name)
        for name in ("tonnage", "build_date")
    }
    # An incorrect size distorts both ratios that use it but not the third, which identifies the bad value.
    for size in ("length", "tonnage", "deadweight"):
        ratios = [name for name in _TYPE_SPREADS if size in name and name != size]
        scores[f"{size}_out_of_proportion"] = least(*map(_type_robust_z_score, ratios))
    for name, stddev in _SISTER_SPREADS.items():
        scores[f"{name}_unlike_sisters"] = (
            F.abs(col(name) - col("by_glimo")[name][1]) / stddev
        )
    has_invalid_size = (least("lbp", "gt", "dwt") < 0) | ~is_finite(col("lbp"))
    scores["size_impossible"] = when(has_invalid_size, IMPOSSIBLE_SIZE_SCORE)
    scores["build_date_invalid"] = when(
        isnotnull("dob") & ~is_year_month(col("dob")), INVALID_DATE_SCORE
    )
    return scores
