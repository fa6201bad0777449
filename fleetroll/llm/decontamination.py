"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each window of words is selected as a fingerprint. Two texts that share a window therefore
share a fingerprint at the same offset within it. Training and benchmark fingerprints are joined, and each seed match
is extended word by word in both directions. Hashes only generate candidates; matches are verified on the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    reverse,
    size,
    sort_array,
    split,
    zeroifnull,
    zip_with,
)

from fleetroll.llm.arrays import split_batches_by_bytes
from fleetroll.llm.rows import KeyedRows, checkpoint_to_storage
from fleetroll.llm.spans import merge_spans
from fleetroll.llm.texts import text_or_empty
from fleetroll.llm.words import (
    LOWER_SPLIT_AT_PUNCTUATION,
    TokenizedTexts,
    sliding_minimum,
)
from fleetroll.operators.batching import ensure_parallelism

# Each text yields one row with only its word count, plus one row per fingerprint with its context words.
_SEED_SCHEMA = "key long, n_words long, window int, fingerprint long, place long, before string, gram string, after string"
_BLOOM_BITS_PER_FINGERPRINT = 2048
_MAX_SIEVE_BITS = 1 << 28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 6
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every document.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A document word is a hit if it
    is part of a match with ``window`` consecutive words of a ``benchmark`` item (item_id, text), or with an entire
    shorter item. ``hit_spans`` holds the hits as zero-based (start, stop) word ranges, and ``item_ids`` holds the
    distinct ids of the matched items in ascending order. ``gram_size`` trades off the number of fingerprints against
    false-positive candidates and does not affect the result.

    Null and empty texts have no words, so they never match. An item with a null id produces hits but is omitted from
    ``item_ids``. Duplicate documents each get a result. Either DataFrame may be empty.
    """
    if not 1 <= gram_size <= window:
        raise ValueError("gram must lie between 1 and window.")
    items = KeyedRows.of(benchmark.select("item_id", "text").distinct(), "item_id")
    item_seeds = checkpoint_to_storage(
        _extract_seeds(items, _ItemWinnower(window, gram_size)).dropna(
            subset="fingerprint"
        )
    )
    window_sizes = sorted(
        row.window for row in item_seeds.select("window").distinct().collect()
    )

    keyed = KeyedRows.of(docs)
    doc_seeds = checkpoint_to_storage(
        _extract_seeds(
            keyed,
            _DocumentWinnower(window_sizes, gram_size, _build_bloom_filter(item_seeds)),
        )
    )
    matches = checkpoint_to_storage(
        _extend_seed_matches(doc_seeds, item_seeds.join(items.select("item_id"), "key"))
    )

    item_ids = matches.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    spans = merge_spans(matches.drop("item_id").distinct()).toDF(
        "key", "n_hit", "hit_spans"
    )
    contaminated = spans.join(item_ids, "key")
    results = (
        doc_seeds.where(isnull("fingerprint"))
        .select("key", "n_words")
        .join(contaminated, "key", "left")
    )
    defaults = {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
    return keyed.attach(
        results.withColumns(
            {
                **defaults,
                "n_hit": zeroifnull("n_hit"),
                "contaminated": isnotnull("n_hit"),
            }
        )
    )


def winnow(
    words: TokenizedTexts, window: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of each window's minimum-hash k-gram. Ties go to the rightmost k-gram."""
    hashes = words.gram_hashes(gram_size)
    window_starts = words.gram_starts(window)
    min_hashes = sliding_minimum(hashes, window - gram_size + 1)
    argmin_offsets = np.zeros(len(hashes), np.int32)
    for offset in range(1, window - gram_size + 1):
        argmin_offsets[:-offset][hashes[offset:] == min_hashes[:-offset]] = offset
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + argmin_offsets[window_starts]] = True
    return np.flatnonzero(is_selected), hashes[is_selected]


@dataclass(frozen=True)
class _ItemWinnower:
    """Fingerprints benchmark items, capping the window size at each item's word count."""

    window: int
    gram: int

    def fingerprints(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        window_sizes = np.minimum(words.counts, self.window)
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            gram_starts, hashes = winnow(words, window, min(self.gram, window))
            uses_window = window_sizes[words.owners[gram_starts]] == window
            yield window, gram_starts[uses_window], hashes[uses_window]


@dataclass(frozen=True)
class _DocumentWinnower:
    """Fingerprints documents at each benchmark window size, pruning non-matches with the Bloom filter ``sieve``."""

    windows: list[int]
    gram: int
    sieve: np.ndarray

    def fingerprints(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for window in self.windows:
            gram_starts, hashes = winnow(words, window, min(self.gram, window))
            bit_indices = hashes % np.uint64(64 * len(self.sieve))
            might_match = (self.sieve[bit_indices // 64] >> bit_indices % 64) & 1 == 1
            yield window, gram_starts[might_match], hashes[might_match]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the fingerprints, capped at 32 MB. False positives only add join input."""
    num_bits = min(
        1 << (max(item_seeds.count(), 1) * _BLOOM_BITS_PER_FINGERPRINT).bit_length(),
        _MAX_SIEVE_BITS,
    )
    bit_indices = item_seeds.select(
        pmod("fingerprint", lit(num_bits)).cast("int").alias("bit")
    )
    bitmasks = (
        bit_indices.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_seeds(
    texts: KeyedRows, winnower: _ItemWinnower | _DocumentWinnower
) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = TokenizedTexts(batch["text"], LOWER_SPLIT_AT_PUNCTUATION)
            # Include an empty seed table so that every batch has the full schema, even if the benchmark is empty.
            empty_seeds = _build_seeds_with_context(
                batch["key"], words, 1, 1, np.zeros(0, np.int64), np.zeros(0, np.uint64)
            )
            tables = [
                pa.table({"key": batch["key"], "n_words": words.counts}),
                empty_seeds,
            ]
            for window, gram_starts, hashes in winnower.fingerprints(words):
                tables.append(
                    _build_seeds_with_context(
                        batch["key"],
                        words,
                        window,
                        min(winnower.gram, window),
                        gram_starts,
                        hashes,
                    )
                )
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return ensure_parallelism(texts.select(text_or_empty().alias("text"))).mapInArrow(
        fingerprint_partition, _SEED_SCHEMA
    )


def _build_seeds_with_context(
    keys: pa.Array,
    words: TokenizedTexts,
    window: int,
    gram_size: int,
    gram_starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.Table:
    """Build a table of fingerprints with their k-grams and up to ``window - gram_size`` context words on each side."""
    text_indices = words.owners[gram_starts]
    positions = gram_starts - words.bounds[text_indices]
    num_before = np.minimum(positions, window - gram_size)
    num_after = np.minimum(
        words.counts[text_indices] - positions - gram_size, window - gram_size
    )
    context = {
        "before": words.phrases(gram_starts - num_before, num_before),
        "gram": words.phrases(gram_starts, np.full(len(gram_starts), gram_size)),
        "after": words.phrases(gram_starts + gram_size, num_after),
    }
    return pa.table(
        {
            "key": keys.take(text_indices),
            "window": np.full(len(gram_starts), window, np.int32),
            "fingerprint": hashes.view(np.int64),
            "place": positions,
            **{
                name: phrases.cast(pa.binary()).view(pa.string())
                for name, phrases in context.items()
            },
        }
    )


def _extend_seed_matches(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return (key, item_id, start, stop) for each seed match that extends to at least a full window."""
    item_columns = {name: f"item_{name}" for name in ("before", "gram", "after")}
    # Deduplicate phrases shared by several items, such as a common instruction, so each match is extended only once.
    item_phrases = item_seeds.withColumnsRenamed(item_columns).select(
        "window", "fingerprint", *item_columns.values(), "item_id"
    )
    candidates = doc_seeds.join(
        item_phrases.drop("item_id").distinct(), ["window", "fingerprint"]
    )

    left_extension = _common_prefix_length(
        reverse(_split_words("before")), reverse(_split_words("item_before"))
    )
    right_extension = _common_prefix_length(
        _split_words("after"), _split_words("item_after")
    )
    extended = candidates.where(col("gram") == col("item_gram")).withColumns(
        {
            "start": col("place") - left_extension,
            "stop": col("place") + size(_split_words("gram")) + right_extension,
        }
    )
    verified = extended.where(col("stop") - col("start") >= col("window"))
    with_item_ids = verified.join(
        item_phrases.distinct(), ["window", "fingerprint", *item_columns.values()]
    )
    return with_item_ids.select("key", "item_id", "start", "stop")


def _split_words(column: str) -> Column:
    return array_remove(split(column, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    mismatches = zip_with(left, right, lambda x, y: ~x.eqNullSafe(y))
    return array_position(array_append(mismatches, True), True) - 1
