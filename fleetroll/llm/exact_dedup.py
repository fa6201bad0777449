"""Exact deduplication that handles heavy hitters separately, using only DataFrame functions.

A Misra-Gries sketch identifies candidate frequent digests. Their exact counts and surviving rows are computed and
broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space; null is treated as
empty. In each group, the row with the lowest ``doc_id`` is kept. Null ids sort last, and exactly one of several
identical rows is kept. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    isnull,
    lower,
    monotonically_increasing_id,
    nth_value,
    row_number,
    sha2,
    unhex,
    zeroifnull,
)

from fleetroll.llm.rows import KeyedRows, checkpoint_to_storage, unused_column_name
from fleetroll.llm.texts import collapse_whitespace, text_or_empty
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.joins import join_on

DEFAULT_NUM_COUNTERS = 1024
_BLOCK_ROWS_PER_COUNTER = 64


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalised text as a binary column."""
    return unhex(sha2(collapse_whitespace(text_or_empty()), 256))


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. ``counters`` does not affect the result."""
    keyed = KeyedRows.of(docs)
    digests = _compute_digests(keyed)
    heavy_hitters = broadcast(
        checkpoint_to_storage(find_heavy_hitters(digests, counters))
    )
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        join_on(infrequent, _aggregate_by_digest(infrequent), ["digest"])
    )
    is_kept = col("key") == col("keep_key")
    hex_digest = lower(F.hex("digest"))
    return keyed.attach(
        marked.select(
            "key",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            hex_digest.alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows. Duplicates of heavy hitters are dropped before any text is shuffled."""
    keyed = KeyedRows.of(docs)
    digest_col, keep_key_col, rank_col = (
        unused_column_name(keyed.rows, name) for name in ("digest", "keep_key", "rank")
    )
    heavy_hitters = (
        find_heavy_hitters(_compute_digests(keyed), counters)
        .select("digest", "keep_key")
        .toDF(digest_col, keep_key_col)
    )
    remaining = (
        keyed.rows.withColumn(digest_col, text_digest())
        .join(broadcast(heavy_hitters), digest_col, "left")
        .where(isnull(keep_key_col) | (col(keep_key_col) == col(keyed.key)))
    )
    ranked = remaining.withColumn(
        rank_col, row_number().over(Window.partitionBy(digest_col).orderBy(keyed.key))
    )
    return ranked.where(col(rank_col) == 1).drop(
        digest_col, keep_key_col, rank_col, keyed.key
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact group size and surviving row of each digest in more than 1 / (counters + 1) of the rows.

    The result has at most ``counters`` rows.
    """
    candidates = digests.join(
        broadcast(sketch_frequent_digests(digests, counters)), "digest", "left_semi"
    )
    return _aggregate_by_digest(candidates).where(
        col("group_size") * (counters + 1) > digests.count()
    )


def sketch_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Build a Misra-Gries sketch (digest, count) with at most ``counters`` rows.

    Counts are never overestimated, and are underestimated by at most rows / (counters + 1). Blocks of consecutive rows
    are sketched independently and then merged (Agarwal et al., "Mergeable summaries", 2012). Within a block,
    subtracting the (counters + 1)-th largest count applies all of the algorithm's decrements at once.
    """
    row_id = monotonically_increasing_id()
    blocks = digests.select(
        "digest", floor(row_id / (counters * _BLOCK_ROWS_PER_COUNTER)).alias("block")
    )
    counts = blocks.repartition("block").groupBy("block", "digest").count()
    count_window = Window.partitionBy("block").orderBy(desc("count"))
    block_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(nth_value("count", counters + 1).over(block_window))
    sketches = counts.withColumn("count", col("count") - decrement).where(
        col("count") > 0
    )
    merged = sketches.groupBy("digest").agg(F.sum("count").alias("count"))
    return merged.orderBy(desc("count"), "digest").limit(counters)


def _compute_digests(keyed: KeyedRows) -> DataFrame:
    return checkpoint_to_storage(
        ensure_parallelism(keyed.select("doc_id", "text")).select(
            "key", "doc_id", text_digest().alias("digest")
        )
    )


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("key").alias("keep_key"),
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
