"""Tests for packed unique-signature counting, using a plain Counter as the reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from fleetroll.llm.jaccard import census
from tests.support.compare import assert_same_rows

SCHEMA = "key long, entry long, signature long"


@pytest.mark.parametrize(
    ("expected", "bucket_size"), [(0, census.BUCKET_SIZE), (6000, 10), (0, 10)]
)
def test_counts_are_independent_of_bucketing(spark, expected, bucket_size):
    rng = random.Random(3)
    keys = [-(2**63), 2**63 - 1, *range(-20, 20)]
    signatures = [rng.getrandbits(64) - 2**63 for _ in range(4000)]
    sampled_signatures = rng.choices(signatures, k=4000) + [0] * 2000
    rng.shuffle(sampled_signatures)
    rows = [
        (rng.choice(keys), rng.randrange(3), signature)
        for signature in sampled_signatures
    ]
    signature_counts = Counter(sampled_signatures)
    unique_counts = Counter(
        (key, entry)
        for key, entry, signature in rows
        if signature_counts[signature] == 1
    )

    actual_df = census.count_unique_signatures(
        spark.createDataFrame(rows, SCHEMA), iter, expected, bucket_size
    )
    assert_same_rows(
        actual_df, [(*group_key, count) for group_key, count in unique_counts.items()]
    )


def test_frequent_signature_is_combined_into_one_record_before_shuffle():
    batch = pa.record_batch(
        {"key": range(5000), "entry": [0] * 5000, "signature": [0] * 5000}
    )
    (packed_batch,) = census._UniqueSignatureCounter(buckets=7, bucket_size=5000).deal(
        iter, 0, iter([batch])
    )
    assert list(map(len, packed_batch["parcel"].to_pylist())) == [
        census._OCCURRENCE_DTYPE.itemsize
    ]


def test_empty_input(spark):
    assert census.count_unique_signatures(
        spark.createDataFrame([], SCHEMA), iter, 0
    ).isEmpty()
