"""Tests for the built-in corpus queries on sample tables, against reference SQL, pure Python or held-out labels."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetroll.llm import queries
from fleetroll.llm.__main__ import main
from fleetroll.llm.license_notices import NOTICES
from fleetroll.sources.catalog import table_path
from fleetroll.workspace import materialize
from tests.support.compare import assert_same_rows, assert_same_table


def read_column_by_id(dataset, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(table_path(dataset.folder, table)).to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    ["benchmark_decontamination", "exact_dedup", "substring_dedup", "url_filter"],
)
def test_query_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.register(table, pq.read_table(table_path(small.folder, table)))
        expected = connection.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small.folder).toArrow(), expected)


@pytest.mark.parametrize("query", [queries.license_scan, queries.exact_dedup])
def test_physical_plans_have_no_python_or_cartesian_operators(
    spark, small, query, monkeypatch
):
    steps = []
    monkeypatch.setattr(
        "fleetroll.llm.rows.materialize", lambda df: steps.append(df) or materialize(df)
    )
    steps.append(query(spark, small.folder))
    plans = "".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert len(steps) > 1 and not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )


def test_query_runs_from_command_line(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetroll.llm.__main__.build_session", lambda: spark)
    main(["url_filter", small.folder, str(tmp_path / "verdicts")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "verdicts")),
        queries.url_filter(spark, small.folder),
    )


def test_detected_licenses_match_notices_in_text(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    for row in queries.license_scan(spark, sample.folder).collect():
        expected_licenses = {
            name
            for name, notices in NOTICES.items()
            if any(notice in texts[row.doc_id] for notice in notices)
        }
        assert expected_licenses <= {match.license for match in row.license_matches}
        assert row.license is None or any(
            word in texts[row.doc_id].lower() for word in ("licens", "rights")
        )


def test_language_id_accuracy_on_held_out_data(spark, sample):
    languages = read_column_by_id(sample, "documents", "lang")
    quality = read_column_by_id(sample, "labels", "quality")
    rows = queries.language_id(spark, sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    is_false_rejection = [row.rejected for row in rows if quality.get(row.doc_id) == 1]
    assert (
        sum(is_correct) / len(is_correct) > 0.97
        and sum(is_false_rejection) / len(is_false_rejection) < 0.01
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark, open_dataset):
    dataset = open_dataset("sf0.1")
    labels = read_column_by_id(dataset, "labels", "toxic")
    rows = queries.toxicity(spark, dataset.folder).where("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_tree_sharding_assigns_every_document(spark, sample):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(sample, "documents", "text").items()
    }
    rows = queries.tree_sharding(spark, sample.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()],
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
