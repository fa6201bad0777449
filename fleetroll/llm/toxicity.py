"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns how pairs of terms act together. It can thus tell an insult that
comes with the mention of a group from either of them alone, wherever in the text they stand.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from fleetroll.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    slice_by_bytes,
    split_batches_by_bytes,
)
from fleetroll.llm.factorization import FactorizationMachine, TermSets, TrainingConfig
from fleetroll.llm.rows import checkpoint_to_storage
from fleetroll.llm.texts import text_or_empty
from fleetroll.llm.words import LOWER_SPLIT_AT_PUNCTUATION, TokenizedTexts
from fleetroll.operators.batching import ensure_parallelism

_MODEL_SCHEMA = "slots binary, strengths binary, parameters binary, bias double"
_TERM_BITS = 21
# The leading bytes of a word are terms too, so that its inflections share what is learnt.
_STEM_SIZES = range(3, 9)


def hash_terms(texts: pa.Array) -> TermSets:
    """The distinct words and word stems of each whole text, in lower case."""
    words = TokenizedTexts(pc.utf8_lower(texts), LOWER_SPLIT_AT_PUNCTUATION)
    owners = words.owners.astype(np.uint64) << np.uint64(_TERM_BITS)
    kinds = [(words.hashes, words.lengths > 0)]
    kinds += [
        (words.prefix_hashes(size), words.lengths >= size) for size in _STEM_SIZES
    ]
    held = np.sort(
        np.concatenate(
            [
                (owners | hashes % np.uint64(1 << _TERM_BITS))[has]
                for hashes, has in kinds
            ]
        )
    )
    owners, terms = np.divmod(
        held[find_run_offsets(held)[:-1]].view(np.int64), 1 << _TERM_BITS
    )
    return TermSets(terms.astype(np.int32), np.bincount(owners, minlength=len(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 8_000,
    terms_per_class: int = 4_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks as 0 or 1.

    One task fits the machine, on a sample of at most ``rows_per_class`` documents and ``terms_per_class`` terms of each
    class, taken in the order of a hash of the id. Copies of a text count once. A rare class thus keeps all its rows,
    and scores are relative to the sample's balance.

    Other labels, null ids and labels without a document are ignored. An id marked both ways is toxic, and an id
    with several texts gives one of them. Without any label, every text scores 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"toxic": pa.bool_(), "terms": pa.list_(pa.int32())})
        sample = pa.Table.from_batches(
            [batch.cast(schema) for batch in batches], schema
        )
        sets = TermSets(
            pc.list_flatten(sample["terms"]).to_numpy(),
            pc.list_value_length(sample["terms"]).to_numpy(),
        )
        machine = FactorizationMachine.fit(
            sets, sample["toxic"].to_numpy(), 1 << _TERM_BITS, training
        )
        arrays = {
            name: [getattr(machine, name).tobytes()]
            for name in ("slots", "strengths", "parameters")
        }
        yield pa.record_batch({**arrays, "bias": [machine.bias]})

    sample = (
        _sample_training_data(docs, labels, rows_per_class, terms_per_class)
        .repartition(1)
        .sortWithinPartitions("lot")
    )
    fitted = sample.select("toxic", "terms").mapInArrow(fit, _MODEL_SCHEMA).collect()
    if not fitted:
        nothing = np.zeros(0, np.int32)
        return FactorizationMachine.fit(
            TermSets(nothing, nothing), nothing.astype(bool), 1 << _TERM_BITS, training
        )
    (row,) = fitted
    strengths = np.frombuffer(row.strengths, np.float32)
    parameters = np.frombuffer(row.parameters, np.float32)
    return FactorizationMachine(
        np.frombuffer(row.slots, np.int32),
        strengths,
        parameters.reshape(-1, len(strengths)),
        row.bias,
    )


def score_toxicity(
    docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 from ``threshold`` on, from the whole text alone.

    A null or wordless text gets the score of the machine's bias. Repeated rows get equal scores, and an empty table
    gives an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    machine.probabilities(hash_terms(texts[part]))
                    for part in slice_by_bytes(texts)
                ]
            )
        )

    # So marked, it is not run a second time for a filter on its result.
    scored = ensure_parallelism(docs).withColumn(
        "score", score.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_terms: int
) -> DataFrame:
    """(toxic, terms, lot) within both bounds. The ids are chosen first and broadcast, so no text is shuffled."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = hash_terms(batch["text"])
            terms = pa.ListArray.from_arrays(lengths_to_offsets(sets.sizes), sets.terms)
            yield batch.drop_columns("text").append_column("terms", terms)

    mark = col("toxic").try_cast("double")
    marked = (
        labels.where(mark.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(mark) == 1).alias("toxic"))
    )
    drawn = marked.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "lot", xxhash64("doc_id")
    )
    toxic, harmless = (
        drawn.where(col("toxic") == label).orderBy("lot").limit(max_rows)
        for label in (True, False)
    )

    texts = ensure_parallelism(docs.select("doc_id", "text")).join(
        broadcast(checkpoint_to_storage(toxic.union(harmless))), "doc_id"
    )
    examples = texts.select(
        "toxic", "lot", make_valid_utf8(text_or_empty()).alias("text")
    )
    examples = examples.mapInArrow(extract, "toxic boolean, lot long, terms array<int>")
    # One example per id, and then one per text.
    per_id = examples.groupBy("toxic", "lot").agg(F.min("terms").alias("terms"))
    distinct = checkpoint_to_storage(
        per_id.groupBy("toxic", "terms").agg(F.min("lot").alias("lot"))
    )

    sizes = (
        distinct.select("toxic", "lot", F.size("terms").alias("terms"))
        .toArrow()
        .to_pandas()
        .sort_values("lot")
    )
    last_lots = (
        sizes[sizes.groupby("toxic")["terms"].cumsum() <= max_terms]
        .groupby("toxic")["lot"]
        .max()
    )
    within = [
        (col("toxic") == bool(label)) & (col("lot") <= int(lot))
        for label, lot in last_lots.items()
    ]
    return distinct.where(reduce(operator.or_, within, lit(False)))
