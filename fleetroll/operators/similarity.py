"""Fuzzy string matching without all-pairs comparisons."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    floor,
    lit,
    md5,
    pandas_udf,
    sequence,
    size,
    substr,
    transform,
    unhex,
    xxhash64,
)

from fleetroll.operators.aggregates import find_duplicate_keys
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.columns import with_column_evaluated_once
from fleetroll.operators.joins import join_on
from fleetroll.workspace import materialize

# Strings with similarity s share an LSH band with probability 1 - (1 - s^10)^48: over 99.5 percent at 0.8,
# and under 0.1 percent at 1/3, the similarity produced by a common suffix such as "shipmanagementltd".
MIN_SIMILARITY = 0.8
_NUM_BANDS = 48
_HASHES_PER_BAND = 10

_NUM_SEGMENTS = 4


def one_edit_groups(df: DataFrame, text_col: str, member_col: str) -> DataFrame:
    """Group rows whose alphanumeric strings are within edit distance 1, returning ``members`` arrays.

    Every such pair appears in at least one group. A group holds the strings that match one pattern: a string
    with a single wildcard substituted or inserted. The alphabet size thus bounds the distinct strings per group.

    To limit the number of patterns, each pattern length is first split into segments. Wildcard positions
    within a segment are generated only for strings that equal another string everywhere outside it.
    """
    length = col("_length")
    start = col("_start")
    end = col("_end")

    def mask_range(mask_start: Column, mask_end: Column) -> Column:
        return concat_ws(
            "?", F.left(text_col, mask_start), F.right(text_col, length - mask_end)
        )

    def segment_offset(segment_index: Column) -> Column:
        return floor(length * segment_index / _NUM_SEGMENTS).cast("int")

    segments = (
        ensure_parallelism(df.select(member_col, text_col))
        .withColumn(
            "_length", explode(array(F.length(text_col), F.length(text_col) + 1))
        )
        .withColumn("_stretch", explode(lit(list(range(_NUM_SEGMENTS)))))
        .withColumns(
            {
                "_start": segment_offset(col("_stretch")),
                "_end": segment_offset(col("_stretch") + 1),
            }
        )
        .where(start < end)
        .withColumn("_frame", xxhash64(length, mask_range(start, end)))
    )
    candidates = join_on(
        segments,
        find_duplicate_keys(segments, ["_frame"]),
        ["_frame"],
        "left_semi",
        may_broadcast=False,
    )
    wildcards = candidates.withColumn("_at", explode(sequence(start, end - 1)))
    # Shuffle a digest of each pattern so that shuffle size is not quadratic in string length.
    pattern_digest = unhex(md5(mask_range(col("_at"), col("_at") + 1)))
    groups = wildcards.groupBy(pattern_digest).agg(
        collect_set(member_col).alias("members")
    )
    return groups.select("members").where(size("members") > 1)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a string, which must have at least three code points."""
    starts = sequence(lit(1), F.length(text) - 2)
    return array_distinct(transform(starts, lambda start: substr(text, start, lit(3))))


def similarity_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames on a trigram Jaccard ``similarity`` of at least :data:`MIN_SIMILARITY`.

    Candidate pairs come from MinHash LSH and are then scored exactly, so there are no false positives.
    Strings with identical trigram sets always match.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    candidates = (
        join_on(
            _explode_lsh_bands(left),
            _explode_lsh_bands(right),
            ["band"],
            may_broadcast=False,
        )
        .drop("band")
        .distinct()
    )
    with_trigrams = candidates.select(
        "*", trigrams(col(left_col)).alias("_a"), trigrams(col(right_col)).alias("_b")
    )
    jaccard = size(array_intersect("_a", "_b")) / size(array_union("_a", "_b"))
    scored = with_column_evaluated_once(with_trigrams, "similarity", jaccard).drop(
        "_a", "_b"
    )
    return scored.where(col("similarity") >= MIN_SIMILARITY)


def _explode_lsh_bands(df: DataFrame) -> DataFrame:
    text = col(df.columns[0])
    distinct_df = ensure_parallelism(
        materialize(df.where(F.length(text) >= 3).distinct())
    )
    hashes = transform(trigrams(text), lambda trigram: xxhash64(trigram))
    return distinct_df.select(
        text, explode_outer(_make_band_key_function()(hashes)).alias("band")
    )


def _make_band_key_function() -> Callable[[Column], Column]:
    """Build a pandas UDF that maps a string's trigram hashes to one key per LSH band."""
    rng = np.random.default_rng(0)
    multipliers, weights = (
        rng.integers(2**63, size=(2, _NUM_BANDS, _HASHES_PER_BAND), dtype=np.int64) * 2
        + 1
    )

    @pandas_udf("array<bigint>")
    def band_keys(hash_sets: pd.Series) -> pd.Series:
        return hash_sets.map(
            lambda hashes: (
                np.multiply.outer(hashes, multipliers).min(axis=0) * weights
            ).sum(axis=1)
        )

    return band_keys
