"""Blocking step of the similarity join: partition a corpus into families so that no link crosses families.

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle inequality cannot prune
them. This exact filter can. Shingles are hashed into a number of buckets that depends on the set's size class, and
each bucket yields one signature. Linked sets differ in few shingles, which bounds their number of mismatched
signatures. That bound is the set's ``allowance`` (Deng, Li, Wen and Feng, "An efficient partition based method for
exact set similarity joins", 2015).

No pairs are generated here. A set with more unique signatures than its allowance has no links. The other sets use
prefix filtering: any two linked sets share a signature among their ``allowance + 1`` rarest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    posexplode,
    row_number,
    try_divide,
    zeroifnull,
)

from fleetroll.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    slice_by_bytes,
    split_batches_by_bytes,
)
from fleetroll.llm.jaccard.census import Batches, count_unique_signatures
from fleetroll.llm.jaccard.components import label_components
from fleetroll.llm.jaccard.shingles import ShingleSets
from fleetroll.llm.rows import checkpoint_to_storage

# Maximum set size in each size class.
_CLASS_SIZES = np.ceil(8 * 1.5 ** np.arange(52)).astype(np.int64)
# Extra buckets beyond the allowance let the prefix filter skip buckets that are empty or hold only common phrases.
_PARTS_PER_ALLOWANCE = 1.4
_SPARE_PARTS = 8

SetReader = Callable[[pa.Array], ShingleSets]


@dataclass(frozen=True)
class Entries:
    """Assignments of sets to size classes. A pair is matched in the size class of its smaller set.

    ``counts`` has one value per set. The other arrays have one value per (set, size class) entry.
    """

    counts: np.ndarray
    owners: np.ndarray
    classes: np.ndarray
    parts: np.ndarray
    allowances: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, threshold: Fraction) -> "Entries":
        def max_mismatches(smaller_size: np.ndarray) -> np.ndarray:
            return (
                smaller_size
                * (threshold.denominator - threshold.numerator)
                // threshold.numerator
            )

        min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
        min_classes = np.searchsorted(_CLASS_SIZES, min_match_sizes)
        counts = (np.searchsorted(_CLASS_SIZES, sizes) - min_classes + 1) * (sizes > 0)
        set_indices = np.repeat(np.arange(len(sizes)), counts)
        classes = concat_ranges(min_classes, counts)
        bucket_counts = (
            max_mismatches(_CLASS_SIZES[classes]) * _PARTS_PER_ALLOWANCE
        ).astype(np.int64) + _SPARE_PARTS
        return cls(
            counts,
            set_indices,
            classes,
            bucket_counts,
            max_mismatches(np.minimum(sizes[set_indices], _CLASS_SIZES[classes])),
        )


def compute_signatures(
    df: DataFrame, read_sets: SetReader, threshold: Fraction
) -> DataFrame:
    """Return (key, entry, allowance, signature) rows, given a key and a column that ``read_sets`` converts to sets."""
    return df.mapInArrow(
        partial(_iter_signature_batches, read_sets, threshold),
        "key long, entry long, allowance long, signature long",
    )


def find_candidate_keys(
    profiles: DataFrame, df: DataFrame, read_sets: SetReader, threshold: Fraction
) -> DataFrame:
    """Return keys in ``profiles`` (key, allowances) with at most ``allowance`` unique signatures in some size class."""
    entries = profiles.select(
        "key", posexplode("allowances").alias("entry", "allowance")
    )
    (expected_signatures,) = entries.agg(
        F.sum(col("allowance") * _PARTS_PER_ALLOWANCE + _SPARE_PARTS)
    ).first()
    unique_counts = count_unique_signatures(
        df,
        partial(_iter_signature_batches, read_sets, threshold),
        expected_signatures or 0,
    )
    with_counts = entries.join(unique_counts, ["key", "entry"], "left")
    return checkpoint_to_storage(
        with_counts.where(zeroifnull("count") <= col("allowance"))
        .select("key")
        .distinct()
    )


def find_families(signatures: DataFrame) -> DataFrame:
    """Return (key, family) for sets sharing a rare signature. Each gets an edge only to the signature's minimum key."""
    signature_counts = signatures.groupBy("signature").agg(
        count("*").alias("count"), F.min("key").alias("first_holder")
    )
    # Checkpointing gives the counts their own shuffle, in which Spark can split skewed signatures.
    with_counts = signatures.join(
        checkpoint_to_storage(signature_counts.where(col("count") > 1)),
        "signature",
        "left",
    )
    frequency_window = Window.partitionBy("key", "entry").orderBy(
        asc_nulls_first("count"), "signature"
    )
    rarest = with_counts.withColumn("rank", row_number().over(frequency_window)).where(
        col("rank") <= col("allowance") + 1
    )
    return label_components(
        rarest.selectExpr("key AS node", "first_holder AS other")
    ).toDF("key", "family")


def with_outlier_score(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (key, family, n_shingles, oddness), where ``oddness`` is the set's outlier score within its family.

    The score is the ratio of the set's unique shingles to those it shares with other family members. Every unique
    shingle lowers a pair's similarity, so two sets can link only if their scores sum to at most
    (1 - threshold) / threshold. This separates pages generated from the same template.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "shingles"):
            batch_sets = ShingleSets.unpack(batch["shingles"])
            salted_hashes = batch_sets.values + np.repeat(
                mix_hash64(batch["family"].to_numpy().view(np.uint64)), batch_sets.sizes
            )
            yield pa.record_batch(
                {
                    "key": np.repeat(batch["key"], batch_sets.sizes),
                    "shingle": salted_hashes.view(np.int64),
                }
            )

    exploded = sets.join(families, "key").mapInArrow(
        explode_shingles, "key long, shingle long"
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        count("*").alias("count"), F.min("key").alias("key")
    )
    unique_counts = shingle_counts.where(col("count") == 1).groupBy("key").count()
    with_counts = (
        families.join(sets.select("key", "n_shingles"), "key")
        .join(unique_counts, "key", "left")
        .fillna(0, "count")
    )
    outlier_score = try_divide("count", col("n_shingles") - col("count"))
    return checkpoint_to_storage(
        with_counts.withColumn("oddness", outlier_score)
        .drop("count")
        .dropna(subset="oddness")
    )


def _iter_signature_batches(
    read_sets: SetReader, threshold: Fraction, batches: Batches
) -> Batches:
    for batch in batches:
        keys, contents = batch.columns
        for row_slice in slice_by_bytes(contents):
            yield _build_signature_batch(
                keys[row_slice].to_numpy(), read_sets(contents[row_slice]), threshold
            )


def _build_signature_batch(
    keys: np.ndarray, sets: ShingleSets, threshold: Fraction
) -> pa.RecordBatch:
    entries = Entries.of(sets.sizes, threshold)
    shingles = sets.members(entries.owners)
    sizes = sets.sizes[entries.owners]
    bucket_counts = entries.parts
    bucket_ids = (shingles % np.repeat(bucket_counts, sizes).astype(np.uint64)).astype(
        np.int64
    )
    # A signature is a hash of (size class, bucket) plus the sum of the shingle hashes in that bucket.
    signatures = mix_hash64(
        concat_ranges(entries.classes << 40, bucket_counts).astype(np.uint64)
    )
    np.add.at(
        signatures,
        np.repeat(lengths_to_offsets(bucket_counts)[:-1], sizes) + bucket_ids,
        shingles,
    )
    return pa.record_batch(
        {
            "key": np.repeat(keys[entries.owners], bucket_counts),
            "entry": np.repeat(
                concat_ranges(np.zeros_like(entries.counts), entries.counts),
                bucket_counts,
            ),
            "allowance": np.repeat(entries.allowances, bucket_counts),
            "signature": signatures.view(np.int64),
        }
    )
