"""Find near-duplicate clusters and pairs with an exact metric-space similarity join.

Documents with identical shingle sets are first deduplicated to one representative. :mod:`.families` separates the
documents that pivots cannot prune, and :mod:`.voronoi` finds the links (similar pairs) in each family by recursive
Voronoi partitioning.

Text is tokenized on ASCII whitespace with A to Z lowercased, and shingles are identified by 64-bit hashes. A text
shorter than the shingle size yields one shingle. A null or wordless text yields the empty set and matches nothing, not
even another such text. Duplicate rows are treated as separate, linked documents, and null ids sort last. Empty input
gives an empty result. Results are exact at any threshold, but families grow large below about 0.7.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fleetroll.llm.arrays import lengths_to_offsets, split_batches_by_bytes
from fleetroll.llm.jaccard.components import label_components
from fleetroll.llm.jaccard.families import (
    Entries,
    find_families,
    find_candidate_keys,
    compute_signatures,
    with_outlier_score,
)
from fleetroll.llm.jaccard.shingles import ShingleSets
from fleetroll.llm.jaccard.voronoi import PartitioningConfig, find_links
from fleetroll.llm.rows import KeyedRows, broadcast_if_small, checkpoint_to_storage
from fleetroll.llm.texts import text_or_empty
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.joins import join_on, left_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and not above 1."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` to every row.

    Each cluster is a connected component of linked documents. Its id is the minimum ``doc_id``, and only that row is
    marked ``kept``.
    """
    keyed = KeyedRows.of(docs)
    members, links = _similarity_join(keyed, similarity, partitioning, all_links=False)
    components = label_components(links.selectExpr("key AS node", "other")).toDF(
        "representative", "component"
    )
    clustered = left_join(members, components, ["representative"])
    clustered = clustered.withColumn(
        "component", coalesce("component", "representative")
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min("key").alias("first_key"),
    )
    results = join_on(clustered, component_stats, ["component"]).withColumn(
        "kept", col("key") == col("first_key")
    )
    return keyed.attach(
        results.select("key", "n_shingles", "component_id", "component_size", "kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns the representative pairs (doc_id, other_id, similarity), earlier document first, and the membership
    (doc_id, representative_id). A cluster of n near-duplicates has n(n - 1)/2 pairs; :func:`cluster_near_duplicates`
    avoids enumerating them.
    """
    members, links = _similarity_join(
        KeyedRows.of(docs), similarity, partitioning, all_links=True
    )
    ids = members.select("key", "doc_id")
    pairs = links.selectExpr(
        "least(key, other) AS key", "greatest(key, other) AS other", "similarity"
    ).distinct()
    pairs_with_ids = pairs.join(ids, "key").join(ids.toDF("other", "other_id"), "other")
    membership = members.join(
        ids.toDF("representative", "representative_id"), "representative"
    )
    return pairs_with_ids.select("doc_id", "other_id", "similarity"), membership.select(
        "doc_id", "representative_id"
    )


def _similarity_join(
    keyed: KeyedRows,
    similarity: SimilarityConfig,
    partitioning: PartitioningConfig,
    all_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents (key, doc_id, n_shingles, representative) and the links between representative keys.

    Shingle sets are larger than their texts, so they are recomputed on each scan and checkpointed only for candidates.
    """
    texts = ensure_parallelism(keyed.select(text_or_empty().alias("text")))
    read_sets = partial(ShingleSets.of_texts, size=similarity.words)
    threshold = similarity.fraction
    members = checkpoint_to_storage(
        _with_representatives(
            checkpoint_to_storage(_compute_profiles(texts, similarity))
        ).join(keyed.select("doc_id"), "key")
    )
    representatives = members.where(col("key") == col("representative"))
    candidates = find_candidate_keys(representatives, texts, read_sets, threshold)

    sets = checkpoint_to_storage(
        _pack_shingle_sets(
            texts.join(broadcast_if_small(candidates), "key", "left_semi"), similarity
        )
    )
    families = find_families(
        compute_signatures(
            sets.select("key", "shingles"), ShingleSets.unpack, threshold
        )
    )
    links = find_links(
        sets, with_outlier_score(families, sets), threshold, all_links, partitioning
    )
    return members.drop("allowances"), links


def _compute_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = ShingleSets.of_texts(batch["text"], similarity.words)
            entries = Entries.of(sets.sizes, similarity.fraction)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(packed) for packed in sets.pack()
                    ],
                    "allowances": pa.ListArray.from_arrays(
                        lengths_to_offsets(entries.counts), entries.allowances
                    ),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "key long, n_shingles long, digest binary, allowances array<long>",
    )


def _with_representatives(profiles: DataFrame) -> DataFrame:
    representatives = (
        profiles.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("key").alias("representative"))
    )
    joined = left_join(profiles, representatives, ["digest"]).drop("digest")
    return joined.withColumn("representative", coalesce("representative", "key"))


def _pack_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = ShingleSets.of_texts(batch["text"], similarity.words)
            yield pa.record_batch(
                {"key": batch["key"], "n_shingles": sets.sizes, "shingles": sets.pack()}
            )

    return texts.mapInArrow(pack_batches, "key long, n_shingles long, shingles binary")
