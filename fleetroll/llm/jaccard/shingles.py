"""Represent documents as sets of word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from fleetroll.llm.arrays import lengths_to_offsets, concat_ranges
from fleetroll.llm.words import LOWER_SPLIT_AT_SPACE, TokenizedTexts


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, size: int) -> ShingleSets:
        """Build each text's set of ``size``-word shingles. A shorter text yields one, or none if it has no words."""
        words = TokenizedTexts(texts, LOWER_SPLIT_AT_SPACE)
        hashes = words.gram_hashes(size)
        is_short = (words.counts > 0) & (words.counts < size)
        short_texts = words.phrases(
            words.bounds[:-1][is_short], words.counts[is_short]
        ).to_pylist()
        hashes[words.bounds[:-1][is_short]] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, short_texts), np.uint64
        )

        counts = np.maximum(words.counts - size + 1, 0) + is_short
        values = hashes[concat_ranges(words.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for doc_hashes in np.split(values, offsets[1:-1]):
            doc_hashes.sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[offsets] = True
        return cls(
            values[is_first_occurrence[:-1]],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> ShingleSets:
        """Deserialize sets produced by :meth:`pack`."""
        sets = packed.to_pylist()
        return cls(
            np.frombuffer(b"".join(sets), "<u8"),
            lengths_to_offsets(np.fromiter(map(len, sets), np.int64) // 8),
        )

    def pack(self) -> list[bytes]:
        """Serialize each set to bytes. Equal sets produce identical bytes."""
        return [
            doc_hashes.astype("<u8").tobytes()
            for doc_hashes in np.split(self.values, self.offsets[1:-1])
        ]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated hashes of the selected sets."""
        return self.values[concat_ranges(self.offsets[rows], self.sizes[rows])]

    def overlaps(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the intersection size of each (row, pivot) pair. Requires non-empty sets and at most 64 pivots."""
        vocabulary, inverse_indices = np.unique(
            self.members(pivots), return_inverse=True
        )
        pivot_bitmasks = np.zeros(
            len(vocabulary), np.min_scalar_type(1 << len(pivots) - 1)
        )
        bits = np.array(
            [1 << pivot for pivot in range(len(pivots))], pivot_bitmasks.dtype
        )
        np.add.at(pivot_bitmasks, inverse_indices, np.repeat(bits, self.sizes[pivots]))

        values = self.members(rows)
        vocab_indices = np.searchsorted(vocabulary[:-1], values)
        match_bitmasks = pivot_bitmasks[vocab_indices] * (
            vocabulary[vocab_indices] == values
        )
        starts = lengths_to_offsets(self.sizes[rows])[:-1]
        return np.stack(
            [
                np.add.reduceat(match_bitmasks & bit != 0, starts, dtype=np.int64)
                for bit in bits
            ],
            axis=1,
        )
