"""Numerical routines for language identification: TF-IDF vectors of character n-grams and their centroids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

# Maps each n-gram size, in UTF-8 bytes, to its odd hash multiplier.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LETTERS_ONLY = bytes(
    code if code >= 128 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PIECE_BYTES = 1 << 20
_MIN_CLUSTER_SIZE = 25
_KMEANS_ITERATIONS = 10

Vector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: bytes) -> Vector:
    """Return the hashed n-grams of the full text and their counts, ignoring case, digits and ASCII punctuation."""
    chunk_counts = [
        np.unique(hashes, return_counts=True) for hashes in _iter_ngram_hashes(text)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = sum(
        np.bincount(features, counts, FEATURES) for features, counts in chunk_counts
    )
    return np.flatnonzero(totals), totals[totals > 0]


def document_frequencies(texts: Sequence[bytes]) -> np.ndarray:
    """Count the texts containing each hashed n-gram. Term frequencies are not needed, which avoids a sort."""
    doc_freqs = np.zeros(FEATURES, np.int32)
    for text in texts:
        is_present = np.zeros(FEATURES, bool)
        for hashes in _iter_ngram_hashes(text):
            is_present[hashes] = True
        doc_freqs += is_present
    return doc_freqs


def _iter_ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams, including duplicates, in chunks of bounded size."""
    lowercased = text.decode(errors="replace").lower().encode()
    letters = np.frombuffer(b" " + lowercased.translate(_LETTERS_ONLY) + b" ", np.uint8)
    is_space = letters == ord(" ")
    letters = letters[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    byte_windows = np.ndarray(
        len(letters), "<u4", letters.tobytes() + bytes(3), strides=(1,)
    )

    for start in range(0, len(letters), _PIECE_BYTES):
        hashes = [
            (
                byte_windows[: 1 - size][start : start + _PIECE_BYTES]
                & np.uint32(256**size - 1)
            )
            * np.uint32(multiplier)
            for size, multiplier in _NGRAM_HASH_MULTIPLIERS.items()
        ]
        yield np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS)


def tfidf_unit_vector(ngrams: Vector, idf: np.ndarray) -> Vector:
    """Convert n-gram counts to an L2-normalised TF-IDF vector with sublinear term frequency."""
    features, counts = ngrams
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def fit_spherical_kmeans(vectors: Sequence[Vector], max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids to unit vectors by spherical k-means, seeded with the first vectors.

    Very small clusters are dropped because they would overfit their texts rather than represent the language.
    """
    centroids = np.stack(
        [_unit_centroid([vector]) for vector in vectors[:max_clusters]], axis=1
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.array(
            [np.argmax(weights @ centroids[features]) for features, weights in vectors]
        )
        clusters = [
            np.flatnonzero(assignments == cluster_id)
            for cluster_id in range(centroids.shape[1])
        ]
        clusters = [rows for rows in clusters if len(rows) >= _MIN_CLUSTER_SIZE] or [
            np.arange(len(vectors))
        ]
        centroids = np.stack(
            [_unit_centroid([vectors[row] for row in rows]) for rows in clusters],
            axis=1,
        )
    return centroids.T


def _unit_centroid(vectors: Sequence[Vector]) -> np.ndarray:
    total = np.zeros(FEATURES, np.float32)
    for features, weights in vectors:
        total[features] += weights
    return total / np.linalg.norm(total)


@dataclass(frozen=True)
class LanguageModel:
    """A centroid matrix (one centroid per column) with a language label for each centroid.

    Short texts have few n-grams and so score low against every centroid. ``usual_cosines`` holds the expected cosine
    similarity for each n-gram count in ``usual_sizes``, which is sorted in ascending order.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    usual_sizes: Sequence[float] = (1.0,)
    usual_cosines: Sequence[float] = (1.0,)

    def nearest(self, text: bytes) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine similarity, and the text's n-gram count."""
        ngrams = count_ngrams(text)
        features, weights = tfidf_unit_vector(ngrams, self.idf)
        cosines = weights @ self.centroids.take(features, axis=0)
        return (
            self.languages[cosines.argmax()],
            min(float(cosines.max()), 1.0),
            int(ngrams[1].sum()),
        )

    def usual_cosine(self, size: int) -> float:
        """Return the expected cosine for ``size`` n-grams, assumed to scale with sqrt(size) below the fitted range."""
        interpolated = np.interp(
            np.log(size), np.log(self.usual_sizes), self.usual_cosines
        )
        return float(interpolated * min(size / self.usual_sizes[0], 1) ** 0.5)
