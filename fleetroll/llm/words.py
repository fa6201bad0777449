"""Vectorized tokenization, word hashing and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetroll.llm.arrays import lengths_to_offsets, concat_ranges, mix_hash64

_SPACE = ord(" ")
_ALL_BYTES = [bytes([code]) for code in range(256)]

# Translation tables that map each UTF-8 byte to its normalized value, or to a space if it is a word delimiter.
SPLIT_AT_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _ALL_BYTES)
LOWER_SPLIT_AT_SPACE = SPLIT_AT_SPACE.lower()
LOWER_SPLIT_AT_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" "
    for byte in _ALL_BYTES
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    Text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``. Word ``w`` spans ``lengths[w]`` bytes
    from ``starts[w]``, and text ``t`` starts at byte offset ``text_starts[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.text_starts = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        # Pad the buffer so that the last word can be read eight bytes at a time.
        self._data = (
            delimited.buffers()[2][: self.text_starts[-1]]
            .to_pybytes()
            .translate(translation_table)
            + b" " * 8
        )
        self._in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = self.prefix_hashes(8) + self.lengths.astype(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = self._read(
                self.starts[pending] + offset,
                np.minimum(self.lengths[pending] - offset, 8),
            )
            hashes[pending] = mix_hash64(mix_hash64(hashes[pending]) ^ chunks)
            pending = pending[self.lengths[pending] > offset + 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + length]
            )
        return hashes

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of each word."""
        return mix_hash64(self._read(self.starts, np.minimum(self.lengths, size)))

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word.

        Only the n-grams at :meth:`gram_starts` lie within a single text.
        """
        ngrams = self.hashes.copy()
        for step in range(1, size):
            ngrams[:-step] *= _NGRAM_HASH_MULTIPLIER
            ngrams[:-step] += self.hashes[step:]
        return mix_hash64(ngrams)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of each n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, sizes: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the text of each range of words, with one space after every word."""
        word_indices = concat_ranges(start_indices, sizes)
        offsets = lengths_to_offsets(self.lengths[word_indices] + 1)[
            lengths_to_offsets(sizes)
        ]
        buffers = [
            None,
            pa.py_buffer(offsets),
            self._spellings.take(word_indices).buffers()[2],
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(start_indices), buffers)

    @cached_property
    def _spellings(self) -> pa.LargeBinaryArray:
        keep_mask = self._in_word.copy()
        keep_mask[self.starts + self.lengths] = True
        data = np.frombuffer(self._data, np.uint8)[keep_mask]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths + 1)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        return uint64_windows[starts] & _LEADING_BYTE_MASKS[lengths]


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the ``window_size`` values starting at each index, truncating windows at the end."""
    minima, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima
