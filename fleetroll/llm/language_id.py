"""Language identification by nearest centroid, with rejection of texts that are far from every language.

Texts are normalised TF-IDF vectors of character n-grams. Each language has several centroids, so that its scripts,
topics or styles need not share one.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fleetroll.llm.arrays import split_batches_by_bytes
from fleetroll.llm.language_model import (
    FEATURES,
    LanguageModel,
    fit_spherical_kmeans,
    count_ngrams,
    document_frequencies,
    tfidf_unit_vector,
)
from fleetroll.llm.rows import checkpoint_to_storage, with_struct_fields
from fleetroll.llm.texts import text_or_empty
from fleetroll.operators.batching import ensure_parallelism

UNDETERMINED = "und"
# A centroid takes 256 kB, and every task holds them all.
MAX_CENTROIDS = 1024
MIN_RELATIVE_SIMILARITY = 0.4
_MIN_TEXTS_PER_SIZE = 5


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    calibrate: bool = True,
) -> LanguageModel:
    """Learn from the whole ``text`` and the ``lang`` of the rows that have a language and a letter.

    The centroids are clustered from at most ``sample_per_language`` distinct texts of each language, those with the
    least hashes. The n-grams' document frequencies and the usual cosines are measured on all rows.

    A caller that identifies these rows anyway need not ``calibrate``: :func:`reject_by_training_scores` then takes the
    usual cosines from their scores.
    """
    labelled = (
        ensure_parallelism(docs.select("lang", "text"))
        .select(col("lang").cast("string"), _text_if_has_letters())
        .dropna()
    )
    sample = _sample_per_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _inverse_document_frequencies(labelled)

    def centroids_of(language: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("lot")
        ngrams = zip(
            *(
                [cell.values.to_numpy() for cell in texts[name]]
                for name in ("features", "counts")
            )
        )
        found = fit_spherical_kmeans(
            [tfidf_unit_vector(counted, idf) for counted in ngrams],
            centroids_per_language,
        )
        return pa.table(
            {
                "lang": [language[0].as_py()] * len(found),
                "centroid": [row.tobytes() for row in found],
            }
        )

    rows = sorted(
        _to_ngram_counts(sample)
        .groupBy("lang")
        .applyInArrow(centroids_of, "lang string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, FEATURES)
    model = LanguageModel(idf, centroids.T.copy(), [row.lang for row in rows])
    return (
        _calibrate_model(model, _score_labelled_texts(model, labelled))
        if calibrate
        else model
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add ``lang_pred``, its cosine as ``score``, ``rejected`` and the size in ``ngrams``, from the whole text alone.

    A text is rejected if its cosine is under ``min_closeness`` times the usual one for its size; it is still given its
    nearest language, the first by name in a tie. A text that is null or has no letter is ``und`` with score 0, and
    rejected. A model that has seen no text calls every text ``und``, and rejects none that has a letter. Repeated rows
    get equal results, and an empty table gives an empty result. A text that was not scored has no size.
    """

    def judge(text: bytes | None) -> tuple[str, float, bool, int | None]:
        if text is None or not model.languages:
            return UNDETERMINED, 0.0, text is None, None
        language, cosine, size = model.nearest(text)
        return language, cosine, cosine < min_closeness * model.usual_cosine(size), size

    @arrow_udf("lang_pred string, score double, rejected boolean, ngrams long")
    def predict(texts: pa.Array) -> pa.Array:
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "ngrams": pa.int64(),
        }
        return pa.array([judge(text.as_py()) for text in texts], pa.struct(fields))

    # So marked, it is not run a second time for a filter on its result.
    return with_struct_fields(
        ensure_parallelism(docs), predict.asNondeterministic()(_text_if_has_letters())
    )


def reject_by_training_scores(
    identified: DataFrame,
    model: LanguageModel,
    training: Column,
    min_closeness: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Set ``rejected`` as if the model had been calibrated on the ``training`` rows, without scoring any text again.

    The rows have ``lang`` and the results of :func:`identify_languages`. They are stored, so leave out the text.
    """
    identified = checkpoint_to_storage(identified)
    scores = (
        identified.where(training)
        .dropna(subset=["lang", "ngrams"])
        .select("ngrams", "score")
    )
    # Tasks need only the usual cosines, not the centroids.
    limits = replace(
        _calibrate_model(model, scores.toDF("size", "cosine")),
        idf=np.empty(0),
        centroids=np.empty(0),
    )

    @arrow_udf("double")
    def usual_cosine(sizes: pa.Array) -> pa.Array:
        return pa.array(
            [size and limits.usual_cosine(size) for size in sizes.to_pylist()],
            pa.float64(),
        )

    is_distant = col("score") < min_closeness * usual_cosine("ngrams")
    return identified.withColumn("rejected", coalesce(is_distant, "rejected"))


def _text_if_has_letters() -> Column:
    return when(text_or_empty().rlike(r"\p{L}"), text_or_empty().cast("binary")).alias(
        "text"
    )


def _sample_per_language(
    labelled: DataFrame, per_language: int, max_languages: int
) -> DataFrame:
    """(lang, lot, text). Only hashes are ranked, and the chosen ones are broadcast once their number is checked."""
    drawn = labelled.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    lots = checkpoint_to_storage(drawn.select("lang", "lot").distinct())
    sizes = checkpoint_to_storage(lots.groupBy("lang").count())
    if sizes.count() > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; ask for fewer centroids per language."
        )
    # Lots are uniform, so a language's least ones lie in a known part of their range, and only that part is ranked.
    expected_rank = col("lot") / 2.0**63 * col("count")
    shortlist = lots.join(broadcast(sizes), "lang").where(
        expected_rank <= 1.2 * per_language + 100
    )
    ranked = shortlist.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    chosen = ranked.where(col("rank") <= per_language).select("lang", "lot")
    return drawn.join(broadcast(chosen), ["lang", "lot"], "left_semi").distinct()


def _to_ngram_counts(sample: DataFrame) -> DataFrame:
    """Replace texts by their n-gram counts, whose size is bounded however long a text is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ngrams = zip(*map(count_ngrams, batch["text"].to_pylist()))
            features, counts = (
                [values.astype(np.int32) for values in column] for column in ngrams
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "lot": batch["lot"],
                    "features": features,
                    "counts": counts,
                }
            )

    return sample.mapInArrow(
        count, "lang string, lot long, features array<int>, counts array<int>"
    )


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place after the last feature counts the texts.
        holders = np.zeros(FEATURES + 1, np.int64)
        for batch in split_batches_by_bytes(batches):
            holders[FEATURES] += len(batch)
            holders[:FEATURES] += document_frequencies(batch["text"].to_pylist())
        yield pa.record_batch(
            {"feature": np.flatnonzero(holders), "texts": holders[holders > 0]}
        )

    totals = (
        labelled.select("text")
        .mapInArrow(count, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    holders = np.bincount(
        *(column.to_numpy() for column in totals.toArrow().columns),
        minlength=FEATURES + 1,
    )
    return (1 + np.log((1 + holders[FEATURES]) / (1 + holders[:FEATURES]))).astype(
        np.float32
    )


def _score_labelled_texts(model: LanguageModel, labelled: DataFrame) -> DataFrame:
    """The (size, cosine) of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            _, cosines, sizes = zip(*map(model.nearest, batch["text"].to_pylist()))
            yield pa.record_batch({"size": sizes, "cosine": cosines})

    return labelled.select("text").mapInArrow(measure, "size long, cosine double")


def _calibrate_model(model: LanguageModel, measured: DataFrame) -> LanguageModel:
    """Take the mean ``cosine`` for each doubling of the ``size``. Copies of a text count once."""
    # Decimals add up alike in any order.
    means = avg("size"), avg(col("cosine").cast("decimal(10,9)")).cast("double")
    bands = sorted(
        measured.distinct()
        .groupBy(floor(log2("size")))
        .agg(F.count("*"), *means)
        .collect()
    )
    bands = [band for band in bands if band[1] >= _MIN_TEXTS_PER_SIZE] or bands
    if not bands:
        return model
    _, _, sizes, cosines = zip(*bands)
    return replace(model, usual_sizes=sizes, usual_cosines=cosines)
