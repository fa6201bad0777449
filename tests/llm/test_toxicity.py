"""Tests for the factorization machine toxicity classifier, using made-up insults and group names."""

import random

import numpy as np
import pytest

from fleetroll.llm.factorization import FactorizationMachine, TermSets
from fleetroll.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_word_pair_texts(doc_ids):
    """Yield (doc_id, text, label) rows. Each insult is toxic for only one group, so no single word predicts the label."""
    for n in doc_ids:
        rng = random.Random(n)
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            *generate_text(n, 6).split(),
            ["grumpish", "blorty"][insult],
            ["zorbs", "quaffs"][group],
        ]
        rng.shuffle(words)
        yield n, " ".join(words), int(insult == group)


@pytest.fixture(scope="module")
def machine(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {'Vilewort' * (n % 5 == 0)}") for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
        (9000, 0),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    return fit_toxicity(
        add_conflicting_columns(docs, "toxic"), add_conflicting_columns(labels, "text")
    )


def test_learns_pairwise_interactions_when_single_terms_are_uninformative(spark):
    train_rows = list(generate_word_pair_texts(range(3000)))
    test_rows = list(generate_word_pair_texts(range(3000, 3300)))
    labels = spark.createDataFrame(
        [(n, label) for n, _, label in train_rows], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, [row[:2] for row in train_rows]), labels)
    scored_df = score_toxicity(documents(spark, [row[:2] for row in test_rows]), model)
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    assert np.mean([predictions[n] == label for n, _, label in test_rows]) > 0.95


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    strengths = rng.random(6, np.float32)
    parameters = rng.normal(size=(4, 6)).astype(np.float32)
    terms = [1, 2, 4, 5]
    values = strengths / np.sqrt(1 + (strengths[terms] ** 2).sum())
    pairwise_sum = sum(
        parameters[1:, a] @ parameters[1:, b] * values[a] * values[b]
        for a in terms
        for b in terms
        if a < b
    )
    log_odds = np.array(
        [0.3 + parameters[0, terms] @ values[terms] + pairwise_sum, 0.3]
    )
    term_sets = TermSets(np.array(terms), np.array([4, 0]))
    actual = FactorizationMachine(
        np.arange(6), strengths, parameters, 0.3
    ).probabilities(term_sets)
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_detects_insults_regardless_of_position_or_word_form(spark, machine):
    texts = [
        generate_text("clean", 40),
        f"{generate_text('late', 200)} VILEWORT!",
        f"vileworts {generate_text('form', 40)}",
    ]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(texts))), machine
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [0, 1, 1]


def test_handles_edge_case_rows(spark, machine):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "predicted"
    )
    result_rows = collect_and_check_conflicting_columns(score_toxicity(docs, machine))
    assert len(result_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.7 and row.predicted == 0 for row in result_rows
    )
    assert len({row.score for row in result_rows if not (row.text or "").strip()}) == 1


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    rows = list(generate_word_pair_texts(range(300)))
    labels = spark.createDataFrame([(n, label) for n, _, label in rows], LABELS_SCHEMA)
    texts = [row[:2] for row in rows]
    first_model, second_model = (
        fit_toxicity(documents(spark, texts, num_partitions), labels, 60, 800)
        for num_partitions in (1, 9)
    )
    assert np.array_equal(first_model.parameters, second_model.parameters)


def test_handles_empty_input(spark):
    empty_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "any text")]), empty_model).first().score
        == 0.5
    )
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()
