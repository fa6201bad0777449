"""Tests that each corpus pipeline stage takes effect and leaves the retained rows unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from fleetroll.workspace import materialize
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 15)
CLEAN_ROWS = [
    (n, generate_text(n, 150, lang), lang, [None, "a", "b"][n % 3])
    for n, lang in enumerate(["aa", "bb"] * 45)
]
DIRTY_ROWS = [
    (200, "ζψξ θφγ βδπ λμν " * 40, None, "a"),
    (201, CLEAN_ROWS[0][1], "aa", "a"),
    (202, edited(CLEAN_ROWS[1][1], 0, 1), "bb", "b"),
    (203, f"{generate_text('leak', 100)} {BENCHMARK_ITEM}", "aa", "a"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_expected_rows(spark, data_dir):
    source_df = add_conflicting_columns(
        documents(spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows()),
        "kept",
        "score",
        "size",
        "epoch",
        "original",
    )
    docs, id_counts = source_df, [Counter(row.doc_id for row in source_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == source_df.columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts.append(
            Counter(row.doc_id for row in collect_and_check_conflicting_columns(docs))
        )
    initial, language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts

    assert {200, 9000, 9001, 9002, 9003} <= (initial - language_filtered).keys()
    assert language_filtered - deduplicated == Counter(
        [201, 202, 9020, None]
    ) and deduplicated - decontaminated == Counter([203])
    assert (
        decontaminated.keys() >= {row[0] for row in CLEAN_ROWS}
        and mixed.keys() <= decontaminated.keys()
        and mixed.total() > decontaminated.total()
    )
    assert sharded == mixed and docs.columns == [*source_df.columns, "shard", "slot"]
    assert docs.drop("shard", "slot").subtract(source_df).isEmpty()


def test_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert_same_rows(corpus_pipeline.run(spark, data_dir), [])
