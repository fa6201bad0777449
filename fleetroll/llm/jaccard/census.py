"""Count the signatures that are unique to each set.

Nearly all signatures are distinct, so a row and a hash table entry for each would exhaust executor heap memory. They
are shuffled as packed arrays instead, bucketed first by signature and then by set key. The bucket count scales with
the corpus while the bucket size stays fixed. Duplicate occurrences of a signature collapse into one shared marker both
before and after the shuffle, so frequent signatures cause no skew and counts do not depend on how a retried task
batches its rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetroll.llm.arrays import find_run_offsets, mix_hash64
from fleetroll.llm.rows import checkpoint_to_storage

Batches = Iterator[pa.RecordBatch]

BUCKET_SIZE = 500_000
# Counting a subset of the signatures in each pass reduces peak shuffle disk usage.
_PASSES = 2

_OCCURRENCE_DTYPE = np.dtype([("signature", "<u8"), ("key", "<i8"), ("entry", "i1")])
_COUNT_DTYPE = np.dtype([("key", "<i8"), ("entry", "i1"), ("count", "<i4")])
_SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"
# Sentinel ``entry`` value for a marker record, which only indicates that its signature occurs more than once.
_SHARED_MARKER = -1


def count_unique_signatures(
    df: DataFrame,
    signature_fn: Callable[[Batches], Batches],
    estimated_signatures: float,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (key, entry, count) for each entry that has unique signatures.

    ``signature_fn`` maps batches of ``df`` to batches of (key, entry, signature), producing about
    ``estimated_signatures`` signatures in total. Neither that estimate nor ``bucket_size`` affects the result.
    """
    counter = _UniqueSignatureCounter(
        max(math.ceil(estimated_signatures / (_PASSES * bucket_size)), 1), bucket_size
    )

    def run_pass(pass_index: int) -> DataFrame:
        occurrences = df.mapInArrow(
            partial(counter.deal, signature_fn, pass_index), _SHUFFLE_BLOCK_SCHEMA
        )
        partial_counts = _shuffle_by_bucket(occurrences).mapInArrow(
            counter.tally, _SHUFFLE_BLOCK_SCHEMA
        )
        return checkpoint_to_storage(
            _shuffle_by_bucket(partial_counts).mapInArrow(
                _sum_counts, "key long, entry byte, count long"
            )
        )

    pass_counts = reduce(DataFrame.union, map(run_pass, range(_PASSES)))
    return pass_counts.groupBy("key", "entry").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _UniqueSignatureCounter:
    buckets: int
    bucket_size: int

    def deal(
        self,
        signature_fn: Callable[[Batches], Batches],
        pass_index: int,
        batches: Batches,
    ) -> Batches:
        """Yield the signature occurrences for one pass as shuffle blocks, bucketed by signature."""
        for occurrences in map(
            _collapse_duplicate_signatures,
            self._gathered(
                _serialize_for_pass(batch, pass_index)
                for batch in signature_fn(batches)
            ),
        ):
            yield self._parcels(occurrences, occurrences["signature"])

    def tally(self, batches: Batches) -> Batches:
        """Yield partial counts of each bucket's unique signatures as shuffle blocks, bucketed by set key."""
        for blocks in _group_by_bucket(batches):
            occurrences = np.zeros(0, _OCCURRENCE_DTYPE)
            for chunk in self._gathered(blocks):
                occurrences = _collapse_duplicate_signatures(
                    np.concatenate([occurrences, chunk])
                )
            unique = occurrences.compress(occurrences["entry"] != _SHARED_MARKER)
            run_offsets = find_run_offsets(unique["key"], unique["entry"])
            groups = unique.take(run_offsets[:-1])
            partial_counts = np.rec.fromarrays(
                [groups["key"], groups["entry"], np.diff(run_offsets)],
                dtype=_COUNT_DTYPE,
            )
            yield self._parcels(partial_counts, groups["key"].astype(np.uint64))

    def _gathered(self, blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Buffer and deserialize blocks into occurrence arrays of up to roughly twice ``bucket_size`` records."""
        buffer = bytearray()
        for block in blocks:
            buffer += block
            if len(buffer) >= 2 * self.bucket_size * _OCCURRENCE_DTYPE.itemsize:
                yield np.frombuffer(buffer, _OCCURRENCE_DTYPE)
                buffer = bytearray()
        yield np.frombuffer(buffer, _OCCURRENCE_DTYPE)

    def _parcels(
        self, records: np.ndarray, partition_keys: np.ndarray
    ) -> pa.RecordBatch:
        bucket_ids = (mix_hash64(partition_keys) % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        run_offsets = find_run_offsets(bucket_ids[order])
        byte_offsets = (run_offsets * records.itemsize).astype(np.int32)
        data = records.take(order).tobytes()
        blocks = pa.Array.from_buffers(
            pa.binary(),
            len(run_offsets) - 1,
            [None, *map(pa.py_buffer, (byte_offsets, data))],
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[run_offsets[:-1]]].astype(np.int64),
                "parcel": blocks,
            }
        )


def _serialize_for_pass(batch: pa.RecordBatch, pass_index: int) -> bytes:
    indices = np.flatnonzero(batch["signature"].to_numpy() % _PASSES == pass_index)
    return np.rec.fromarrays(
        [batch[name].to_numpy()[indices] for name in _OCCURRENCE_DTYPE.names],
        dtype=_OCCURRENCE_DTYPE,
    ).tobytes()


def _collapse_duplicate_signatures(holdings: np.ndarray) -> np.ndarray:
    """Return the records whose signature occurs once, in input order, then one marker per duplicated signature."""
    signatures = holdings["signature"].copy()
    order = np.argsort(signatures)
    run_offsets = find_run_offsets(signatures[order])
    first_indices = order[run_offsets[:-1]]
    is_unique = np.diff(run_offsets) == 1
    markers = np.zeros(np.count_nonzero(~is_unique), _OCCURRENCE_DTYPE)
    markers["signature"], markers["entry"] = (
        signatures[first_indices[~is_unique]],
        _SHARED_MARKER,
    )
    return np.concatenate([holdings.take(np.sort(first_indices[is_unique])), markers])


def _shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _group_by_bucket(batches: Batches) -> Iterator[Iterator[bytes]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"].to_pylist())
    )
    return (map(itemgetter(1), group) for _, group in groupby(rows, itemgetter(0)))


def _sum_counts(batches: Batches) -> Batches:
    for blocks in _group_by_bucket(batches):
        partial_counts = np.frombuffer(b"".join(blocks), _COUNT_DTYPE)
        partial_counts = partial_counts.take(
            np.lexsort([partial_counts["entry"], partial_counts["key"]])
        )
        starts = find_run_offsets(partial_counts["key"], partial_counts["entry"])[:-1]
        counts = np.add.reduceat(partial_counts["count"], starts, dtype=np.int64)
        yield pa.record_batch(
            {
                "key": partial_counts["key"][starts],
                "entry": partial_counts["entry"][starts],
                "count": counts,
            }
        )
