"""Bloom filtering to separate out rows that cannot match a small set of keys, without shuffling those rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField

from fleetroll.functions.names import named
from fleetroll.workspace import materialize

_NUM_WORDS = 1 << 19


def sieve(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = _NUM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``keys_df`` and rows whose key may be. Null is a valid key.

    Each key sets one bit in a bitmap of at most ``words`` 64-bit words, which is therefore safe to broadcast.
    Hash collisions cause false positives, so the second DataFrame needs an exact check. It grows to include
    all rows as the filter saturates.
    """
    return BloomFilter.of(keys_df, key, words).split(df)


@dataclass(frozen=True)
class BloomFilter:
    """The single-hash Bloom filter used by :func:`sieve`, reusable across multiple DataFrames."""

    table: DataFrame
    key: StructField
    words: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, words: int = _NUM_WORDS) -> BloomFilter:
        word_index, mask = _word_index_and_mask(key, words)
        return cls(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
            keys_df.schema[key],
            words,
        )

    def stored(self) -> BloomFilter:
        """Return a copy of the filter with its bitmap materialized, so that it is computed only once."""
        return replace(self, table=materialize(self.table))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key is definitely not in the filter and rows whose key may be."""
        if df.schema[self.key.name].dataType != self.key.dataType:
            raise TypeError(
                f"The key {self.key.name} has a different type on each side."
            )
        word_index, mask = _word_index_and_mask(self.key.name, self.words)
        probed = df.withColumn("_word", word_index).join(
            broadcast(self.table), "_word", "left"
        )
        is_set = zeroifnull("_bits").bitwiseAND(mask) != 0
        return probed.where(~is_set).drop("_word", "_bits"), probed.where(is_set).drop(
            "_word", "_bits"
        )


def _word_index_and_mask(key: str, words: int) -> tuple[Column, Column]:
    bit_index = pmod(xxhash64(named(key)), lit(64 * words))
    return shiftright(bit_index, 6), call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
