"""Exact substring deduplication using super-k-mer partitioning (as in k-mer counters; Deorowicz et al., 2015).

A window's minimiser is the minimum hash of its short n-grams, so identical windows have the same minimiser. Consecutive
windows with the same minimiser are shuffled to its bucket as one packed string. Within each bucket, windows are sorted
by content, and every occurrence after the first is joined back to its document for removal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, desc, zeroifnull

from fleetroll.llm.arrays import (
    find_run_offsets,
    slice_by_bytes,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from fleetroll.llm.rows import KeyedRows, checkpoint_to_storage, with_struct_fields
from fleetroll.llm.spans import merge_spans
from fleetroll.llm.texts import text_or_empty
from fleetroll.llm.words import SPLIT_AT_SPACE, TokenizedTexts, sliding_minimum
from fleetroll.operators.batching import ensure_parallelism

# Limit the number of heavy minimisers to split so that their array stays within 8 MB.
_MAX_HEAVY_MINIMISERS = 1 << 20
# Pack very long texts in chunks, because their duplicate windows must be materialized as strings.
_WINDOWS_PER_BATCH = 100_000


@dataclass(frozen=True)
class WindowConfig:
    """Settings for deduplicating windows of ``size`` words. The other fields affect only performance.

    Minimisers are n-grams of ``minimiser`` words. A minimiser with more than ``bucket_windows`` windows is heavy, and
    its windows are bucketed by their own hashes to avoid skew. Packed strings overlap and total about three times the
    input size, so the shuffle is split into ``passes`` passes, each of which frees its disk space before the next.
    """

    size: int = 20
    minimiser: int = 4
    bucket_windows: int = 20_000
    passes: int = 2

    def __post_init__(self):
        if not 1 <= self.minimiser <= self.size or self.passes < 1:
            raise ValueError(
                "A minimiser must fit in a window, and there must be a pass."
            )

    def minimisers(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and minimiser of each window."""
        starts = tokens.gram_starts(self.size)
        return (
            starts,
            sliding_minimum(
                tokens.gram_hashes(self.minimiser), self.size - self.minimiser + 1
            )[starts],
        )


def remove_repeated_passages(
    docs: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans`` to every row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed, along with its trailing
    whitespace, if any window containing it also occurs in a document with a smaller id or earlier in the same document.
    Duplicates are detected on the original input. ``removed_spans`` holds zero-based (start, stop) word ranges.

    Null texts and texts shorter than one window are unchanged. Null ids sort last, ties on id are broken by text, and
    one of any identical rows is treated as the first occurrence. Empty input returns an empty result.
    """
    keyed = KeyedRows.of(docs)
    texts = ensure_parallelism(keyed.select(text_or_empty().alias("text")))
    heavy_minimisers = find_heavy_minimisers(texts, config)
    pass_results = [
        checkpoint_to_storage(_find_repeats_in_pass(texts, config, heavy_minimisers, i))
        for i in range(config.passes)
    ]
    spans = merge_spans(reduce(DataFrame.unionByName, pass_results)).toDF(
        "key", "n_removed", "removed_spans"
    )

    @arrow_udf("text string, n_words long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], spans[chunk])
                for chunk in slice_by_bytes(texts)
            ]
        )

    with_spans = keyed.attach(spans).withColumns(
        {
            "n_removed": zeroifnull("n_removed"),
            "removed_spans": coalesce("removed_spans", array()),
        }
    )
    return with_struct_fields(
        with_spans, remove_spans_udf(col("text").cast("string"), "removed_spans")
    )


def find_heavy_minimisers(texts: DataFrame, config: WindowConfig) -> np.ndarray:
    """Return the minimisers whose window count across all texts exceeds the bucket limit.

    The result is capped at roughly the million most frequent; any other has at most a millionth of all windows.
    """

    def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            _, minimisers = config.minimisers(
                TokenizedTexts(batch["text"], SPLIT_AT_SPACE)
            )
            values, counts = np.unique(minimisers, return_counts=True)
            yield pa.record_batch(
                {"minimiser": values.view(np.int64), "windows": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_minimisers, "minimiser long, windows long"
    )
    totals = partial_counts.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    heavy_minimisers = (
        totals.where(col("windows") > config.bucket_windows)
        .orderBy(desc("windows"))
        .limit(_MAX_HEAVY_MINIMISERS)
    )
    return (
        checkpoint_to_storage(heavy_minimisers)
        .toArrow()["minimiser"]
        .to_numpy()
        .view(np.uint64)
    )


def _find_repeats_in_pass(
    texts: DataFrame,
    config: WindowConfig,
    heavy_minimisers: np.ndarray,
    pass_index: int,
) -> DataFrame:
    """Return the (key, start, stop) word spans covered by duplicate windows in this pass's buckets."""

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            tokens = TokenizedTexts(batch["text"], SPLIT_AT_SPACE)
            starts, minimisers = config.minimisers(tokens)
            hashes = tokens.gram_hashes(config.size)[starts]
            buckets = np.where(
                np.isin(minimisers, heavy_minimisers), hashes, minimisers
            )
            selected = np.flatnonzero(buckets % np.uint64(config.passes) == pass_index)
            for chunk in np.split(
                selected, range(_WINDOWS_PER_BATCH, len(selected), _WINDOWS_PER_BATCH)
            ):
                yield _build_super_kmers(
                    tokens,
                    batch["key"],
                    config.size,
                    starts[chunk],
                    hashes[chunk],
                    buckets[chunk],
                )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            split_batches_by_bytes(batches, "packed"), "bucket"
        ):
            yield batch.filter(batch["packed"].is_null()).select(
                ["key", "start", "stop"]
            )
            yield _find_repeats_in_buckets(batch, config.size)

    # Task output depends on batch boundaries, so a retried task must see its rows in the same order.
    sorted_texts = texts.sortWithinPartitions("key")
    packed = sorted_texts.mapInArrow(
        pack_windows, "bucket long, key long, start long, stop long, packed binary"
    )
    bucketed = packed.repartition("bucket").sortWithinPartitions("bucket")
    return bucketed.mapInArrow(find_duplicate_spans, "key long, start long, stop long")


def _build_super_kmers(
    tokens: TokenizedTexts,
    keys: pa.Array,
    size: int,
    starts: np.ndarray,
    hashes: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    """Pack consecutive windows in the same bucket into runs, given each window's start index, hash and bucket.

    Duplicates within the batch are resolved map-side: their runs are emitted without text and bucketed by position.
    Each batch therefore shuffles a passage to its bucket only once, however often it occurs.
    """
    row_indices = tokens.owners[starts]
    keys = keys.to_numpy()[row_indices]
    positions = starts - tokens.bounds[row_indices]
    is_duplicate = _find_duplicate_windows(
        tokens, starts, size, hashes, keys, positions
    )

    run_offsets = find_run_offsets(
        buckets * ~is_duplicate,
        is_duplicate,
        row_indices,
        starts - np.arange(len(starts)),
    )
    first_indices = run_offsets[:-1]
    run_sizes = np.diff(run_offsets) + size - 1
    run_keys = keys[first_indices]
    run_starts = positions[first_indices]
    packed = tokens.phrases(
        starts[first_indices], run_sizes * ~is_duplicate[first_indices]
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "bucket": np.where(
                is_duplicate[first_indices],
                run_keys + run_starts,
                buckets[first_indices].view(np.int64),
            ),
            "key": run_keys,
            "start": run_starts,
            "stop": run_starts + run_sizes,
            "packed": packed.take(
                pa.array(
                    np.arange(len(first_indices)), mask=is_duplicate[first_indices]
                )
            ),
        }
    )


def _find_repeats_in_buckets(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    tokens = TokenizedTexts(batch["packed"], SPLIT_AT_SPACE)
    starts = tokens.gram_starts(size)
    row_indices = tokens.owners[starts]
    keys = batch["key"].to_numpy()[row_indices]
    positions = (
        batch["start"].to_numpy()[row_indices] + starts - tokens.bounds[row_indices]
    )
    is_duplicate = _find_duplicate_windows(
        tokens, starts, size, tokens.gram_hashes(size)[starts], keys, positions
    )
    keys = keys[is_duplicate]
    positions = positions[is_duplicate]
    run_offsets = find_run_offsets(keys, positions - np.arange(len(positions)))
    first_indices = run_offsets[:-1]
    last_indices = run_offsets[1:] - 1
    return pa.record_batch(
        {
            "key": keys[first_indices],
            "start": positions[first_indices],
            "stop": positions[last_indices] + size,
        }
    )


def _find_duplicate_windows(
    tokens: TokenizedTexts,
    starts: np.ndarray,
    size: int,
    hashes: np.ndarray,
    keys: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the windows identical to one with a smaller (key, position).

    Windows with a unique hash are skipped. The rest are compared as strings, so hash collisions never remove text.
    """
    hash_order = np.argsort(hashes)
    group_sizes = np.diff(find_run_offsets(hashes[hash_order]))
    candidates = hash_order[np.repeat(group_sizes > 1, group_sizes)]
    phrase_ids = (
        tokens.phrases(starts[candidates], np.full(len(candidates), size))
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((positions[candidates], keys[candidates], phrase_ids))
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[candidates[order[1:]]] = (
        phrase_ids[order[1:]] == phrase_ids[order[:-1]]
    )
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    tokens = TokenizedTexts(texts, SPLIT_AT_SPACE)
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text, word_slice = encoded_texts[row], slice(
                tokens.bounds[row], tokens.bounds[row + 1]
            )
            byte_offsets = np.append(
                tokens.starts[word_slice] - tokens.text_starts[row], len(text)
            )
            bounds = [
                0,
                *(
                    byte_offsets[span[field]]
                    for span in row_spans
                    for field in ("start", "stop")
                ),
                len(text),
            ]
            encoded_texts[row] = b"".join(
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
    deduplicated = pa.array(encoded_texts, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(
        [deduplicated, tokens.counts], ["text", "n_words"]
    )
