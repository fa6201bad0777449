"""Tests for the batch tokenizer and its helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetroll.llm.arrays import slice_by_bytes, align_batches_to_groups
from fleetroll.llm.words import (
    LOWER_SPLIT_AT_PUNCTUATION,
    SPLIT_AT_SPACE,
    TokenizedTexts,
    sliding_minimum,
)
from tests.llm.corpora import ascii_lower, split_at_space

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\u00a0",
        "a",
        "A",
        "é",
        "É",
        "7",
        "-",
        "_",
        "abcdefgh",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def decode_words(tokenized):
    all_words = tokenized.phrases(
        np.arange(len(tokenized.starts)), np.ones(len(tokenized.starts), int)
    ).to_pylist()
    return [
        [word.decode()[:-1] for word in all_words[start:stop]]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(TokenizedTexts(column, SPLIT_AT_SPACE)) == list(
        map(split_at_space, texts)
    )
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert decode_words(TokenizedTexts(column, LOWER_SPLIT_AT_PUNCTUATION)) == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), SPLIT_AT_SPACE)
    ngrams = [
        tuple(words[i : i + size])
        for words in map(split_at_space, texts)
        for i in range(len(words) - size + 1)
    ]
    hashes = tokenized.gram_hashes(size)[tokenized.gram_starts(size)].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = {
        "a" * position + "b" + "a" * (size - position)
        for size in range(70)
        for position in range(size + 1)
    }
    assert len(
        set(TokenizedTexts(pa.array([" ".join(variants)]), SPLIT_AT_SPACE).hashes)
    ) == len(variants)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    assert sliding_minimum(np.array(values), width).tolist() == [
        min(values[i : i + width]) for i in range(len(values))
    ]


def test_oversized_text_gets_its_own_slice():
    texts = pa.array(["ab", None, "cd", "x" * 9, "e"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(texts, 4)
    ] == [(0, 3), (3, 4), (4, 5)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_groups_are_not_split_across_batches(values, batch_size):
    batches = (
        pa.record_batch({"value": values[start : start + batch_size]})
        for start in range(0, len(values), batch_size)
    )
    aligned_batches = [
        batch["value"].to_pylist()
        for batch in align_batches_to_groups(batches, "value")
    ]
    assert sum(aligned_batches, []) == values and sum(
        len(set(batch_values)) for batch_values in aligned_batches
    ) == len(set(values))
