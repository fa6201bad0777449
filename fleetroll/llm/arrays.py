"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so a task handles this much text at a time.
SLICE_BYTES = 1 << 20


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which no column changes its value."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings into consecutive slices of at most ``max_bytes``. A longer string is a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of little text."""
    for batch in batches:
        for part in slice_by_bytes(batch[column]):
            yield batch[part]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by a column, so that no value is split between two of them."""
    waiting = []
    for batch in batches:
        last_run = int(
            find_run_offsets(batch[column].to_numpy(zero_copy_only=False))[-2]
        )
        if last_run > 0 or (waiting and waiting[0][column][0] != batch[column][0]):
            yield pa.concat_batches([*waiting, batch[:last_run]])
            waiting = []
        waiting.append(batch[last_run:])
    if waiting:
        yield pa.concat_batches(waiting)
