"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns and their values, regardless of column names.
See each stage's operator for how it handles null, empty and duplicate rows. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files fleetroll.zip corpus_pipeline.py DATA_DIR TARGET
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fleetroll.llm.decontamination import find_contamination
from fleetroll.llm.jaccard.join import SimilarityConfig, cluster_near_duplicates
from fleetroll.llm.language_id import fit_languages, identify_languages
from fleetroll.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from fleetroll.llm.queries import (
    MAX_EPOCHS,
    MIX_SHARE,
    SHARD_COUNT,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from fleetroll.llm.rows import checkpoint_to_storage
from fleetroll.llm.shard_tree import ShardTree
from fleetroll.llm.sharding import assign_shards
from fleetroll.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the corpus's ``lang`` column."""
    return _apply_preserving_schema(
        docs,
        lambda df: identify_languages(df, fit_languages(df)).where(~col("rejected")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return _apply_preserving_schema(
        docs,
        lambda df: cluster_near_duplicates(
            df, SimilarityConfig(words=5, threshold=0.8)
        ).where("kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_schema(
        docs, lambda df: find_contamination(df, benchmark).where(~col("contaminated"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document appears once per epoch that samples it, so ids may repeat."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return _apply_preserving_schema(
        docs, lambda df: apply_mix_plan(plan_mix(df, weights, MIX_SHARE, MAX_EPOCHS))
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, replacing any existing columns with those names."""
    return assign_shards(docs, ShardTree.even(SHARD_COUNT))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sharded training corpus from ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the input rows selected by ``transform``. Rows are packed in a struct so it cannot overwrite columns."""
    return transform(
        docs.select("doc_id", "text", "lang", "source", struct("*").alias("original"))
    ).select("original.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the shards")
    arguments = parser.parse_args()
    corpus = run(build_session(), arguments.data_dir)
    corpus.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        arguments.target
    )
