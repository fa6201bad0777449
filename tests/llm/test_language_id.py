"""Tests for language identification on synthetic languages."""

from unittest.mock import patch

import numpy as np
import pytest

from fleetroll.llm import language_model, queries
from fleetroll.llm.language_id import fit_languages, identify_languages
from tests.llm.corpora import (
    SYLLABLES,
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# One language is written in two scripts, which a single centroid would represent poorly.
LANGUAGE_LABELS = {"aa": "two scripts", "bb": "one script", "cc": "two scripts"}
TRAINING_ROWS = [
    (n, generate_text(n, 3 + n % 90, lang), LANGUAGE_LABELS[lang])
    for n in range(150)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "no text"),
        (1, "123", "no letter"),
        (2, generate_text(2, 50), None),
    ]
    return fit_languages(
        add_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(-n - 1, 4 + n, lang).upper(), LANGUAGE_LABELS[lang])
        for n in range(60)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected
        for row in predictions
    )
    assert (
        set(model.languages) == set(LANGUAGE_LABELS.values())
        and model.languages.count("two scripts") >= 2
    )


def test_out_of_distribution_text_is_rejected_but_still_labelled(spark, model):
    unknown_language_texts = ["ζψξ θφγ βδπ λμν " * 20, "qxj vvy jjq xxq yqv " * 20]
    predictions = identify_languages(
        documents(spark, list(enumerate(unknown_language_texts))), model
    ).collect()
    assert all(
        row.rejected and row.lang_pred in LANGUAGE_LABELS.values()
        for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "rejected"
    )
    predictions = collect_and_check_conflicting_columns(
        identify_languages(docs_df, model)
    )
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGE_LABELS.values()
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert not max(predictions, key=lambda row: len(row.text or "")).rejected


def test_model_is_independent_of_partitioning(spark):
    model_a, model_b = (
        fit_languages(
            documents(spark, TRAINING_ROWS, num_partitions), sample_per_language=60
        )
        for num_partitions in (1, 9)
    )
    assert (
        np.array_equal(model_a.centroids, model_b.centroids)
        and model_a.usual_cosines == model_b.usual_cosines
    )


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    text = generate_text("pieces", 500, "bb").encode()
    unchunked_counts = language_model.count_ngrams(text)
    monkeypatch.setattr(language_model, "_PIECE_BYTES", 97)
    assert all(map(np.array_equal, unchunked_counts, language_model.count_ngrams(text)))


@pytest.mark.parametrize("piece_bytes", [1, 3, 97])
def test_document_frequencies_count_each_ngram_once_per_text(monkeypatch, piece_bytes):
    # The last text is synthetic and deliberately not valid UTF-8.
    texts = [
        b"",
        b"a",
        b"aa  AA, aa!",
        generate_text(1, 80, "bb").encode(),
        generate_text(1, 80, "bb").encode(),
        b"ab\xff\xc3",
    ]
    features = np.concatenate([language_model.count_ngrams(text)[0] for text in texts])
    monkeypatch.setattr(language_model, "_PIECE_BYTES", piece_bytes)
    expected = np.bincount(features, minlength=language_model.FEATURES)
    assert np.array_equal(language_model.document_frequencies(texts), expected)


@pytest.mark.parametrize("training", [TRAINING_ROWS, []], ids=["trained", "untrained"])
def test_query_scores_each_text_once_and_matches_identify_languages(
    spark, tmp_path, training
):
    mixed_language_rows = [
        (500 + n, generate_text(n, n) + " ζψξ θφγ βδπ λμν qxj vvy" * 5)
        for n in range(30)
    ]
    rows = [
        *training,
        *training[:9],
        *mixed_language_rows,
        (1, "123", "no letter"),
        (None, None, "no text"),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs_df = queries.read_corpus_table(spark, str(tmp_path))
    expected_df = identify_languages(
        docs_df, fit_languages(docs_df.where(~queries.is_held_out()))
    )

    with patch.object(
        type(docs_df), "mapInArrow", autospec=True, side_effect=type(docs_df).mapInArrow
    ) as map_in_arrow_spy:
        actual_df = queries.language_id(spark, str(tmp_path)).drop("held_out")
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    # One pass for the document frequencies and one over the sample; none for the baseline cosine similarities.
    assert map_in_arrow_spy.call_count == 2


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = fit_languages(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "word"), (2, "7")]), untrained_model
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
