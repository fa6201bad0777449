"""Queries that run each corpus operator on the full tables in a data directory, using production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    trim,
)

from fleetroll.llm.decontamination import find_contamination
from fleetroll.llm.exact_dedup import mark_exact_duplicates
from fleetroll.llm.jaccard.join import SimilarityConfig, cluster_near_duplicates
from fleetroll.llm.language_id import (
    fit_languages,
    identify_languages,
    reject_by_training_scores,
)
from fleetroll.llm.licenses import scan_licenses
from fleetroll.llm.mixing import assign_round_robin_weights, plan_mix
from fleetroll.llm.shard_tree import ShardTree
from fleetroll.llm.sharding import shard_for_key, write_shards
from fleetroll.llm.substring_dedup import WindowConfig, remove_repeated_passages
from fleetroll.llm.texts import literal_rows, collapse_whitespace, text_or_empty
from fleetroll.llm.toxicity import fit_toxicity, score_toxicity
from fleetroll.llm.url_filter import ALLOW, BLOCK, classify_urls
from fleetroll.sources.catalog import table_path
from fleetroll.workspace import new_scratch_path

SHARD_COUNT = 40
RECORD_HEADER_BYTES = 16
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MAX_EPOCHS = 2
URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a row is in the third of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select("doc_id", "license", "containment", "license_matches")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_languages(docs.where(~is_held_out()), calibrate=False)
    scored = identify_languages(docs, model).select(
        "doc_id", "lang", "lang_pred", "score", "rejected", "ngrams"
    )
    predictions = reject_by_training_scores(scored, model, ~is_held_out())
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards and return each document's shard and slot, plus its assignment if one shard were added."""
    docs = read_corpus_table(spark, data_dir)
    return write_shards(
        docs, ShardTree.even(SHARD_COUNT), new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), ShardTree.even(SHARD_COUNT + 1)).alias(
            "grown_shard"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    marked = mark_exact_duplicates(read_corpus_table(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split of the labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels.where(~is_held_out())), threshold=0.7
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages seen earlier in the corpus, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), WindowConfig(size=20)
    )
    normalized_text = trim(collapse_whitespace(text_or_empty()))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. URLs that match no rule are allowed."""
    rules = spark.range(1).select(literal_rows(URL_RULES))
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, default=ALLOW
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that the tests use to validate the named query."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8").strip()
