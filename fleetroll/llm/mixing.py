"""Source mixing by target weight: full epochs first, then quality-weighted sampling for the remainder.

Uses Efraimidis-Spirakis sampling. Each document gets an exponential key divided by its quality weight. Within each
source, documents are selected in ascending key order until their cumulative size reaches the word budget.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    isnan,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fleetroll.functions.numbers import total
from fleetroll.llm.rows import KeyedRows, checkpoint_to_storage
from fleetroll.llm.texts import text_or_empty, word_count
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.joins import join_on, left_join
from fleetroll.operators.ordered import RangePartitionedWindow

_MIN_QUALITY = 1e-9
_RANDOM_BITS = 52


def prose_quality() -> Column:
    """Return a quality weight from 0 to 1 that drops sharply as the fraction of digits and symbols increases."""
    text = text_or_empty()
    return F.pow(
        1 - try_divide(regexp_count(text, lit(r"[^\p{L}\p{M}\s]")), length(text)), 4
    )


def assign_round_robin_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = checkpoint_to_storage(
        docs.select("source", isnull("source").alias("is_null")).distinct()
    )
    numbered = (
        RangePartitionedWindow.of(sources, [], ["is_null", "source"])
        .numbered("place")
        .rows
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select("source", get(lit(weights), weight_index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken`` to every row.

    A budget of ``total_share`` times the corpus word count is allocated by ``weights`` (source, weight). Targets are
    capped at ``max_epochs`` times the source size, and the excess is redistributed. Documents are never split, so a
    source may miss its target by up to half a document. The same rows and seed give the same mix regardless of
    partitioning.

    Null is treated as a regular source. Sources without a positive weight get no budget; duplicate weight entries
    resolve to the maximum. Null and empty texts have size 0. Documents with a null, NaN or non-positive ``quality``
    are sampled last; it defaults to :func:`prose_quality`. Duplicate rows are sampled independently. Empty input
    returns an empty result.
    """
    if total_share < 0 or max_epochs < 1:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be at least 1."
        )
    keyed = KeyedRows.of(docs)
    sampling_key = _exponential_key(
        col(keyed.key), prose_quality() if quality is None else quality, seed
    )
    columns = (
        "source",
        word_count(text_or_empty()).alias("size"),
        sampling_key.alias("draw"),
    )
    doc_sizes = checkpoint_to_storage(
        KeyedRows(ensure_parallelism(keyed.rows), keyed.key).select(*columns)
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(source_sizes, weights, total_share, max_epochs)
    cumulative = (
        RangePartitionedWindow.of(doc_sizes, ["source"], ["draw", "key"])
        .running_sums({"words_so_far": col("size")})
        .rows
    )

    full_epochs = floor(zeroifnull(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    copies = (
        full_epochs + (col("words_so_far") - col("size") / 2 < remainder).cast("int")
    ).cast("int")
    sampled_words = copies * col("size")
    plan = join_on(cumulative, targets, ["source"])
    return keyed.attach(
        plan.select(
            "key",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            sampled_words.alias("taken"),
        )
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each :func:`plan_mix` row ``copies`` times, with a zero-based ``epoch``."""
    return plan.where(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling. Expects one (source, source_size) row per source.

    Sources saturate in ascending order of capacity / weight. Each source gives a candidate water level (words per unit
    of weight) by assuming all earlier sources are saturated and the rest share the remaining budget. The actual level
    is the maximum of these candidates.
    """
    valid_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    weighted = checkpoint_to_storage(
        left_join(
            sources,
            valid_weights.groupBy("source").agg(F.max("weight").alias("weight")),
            ["source"],
        )
    )
    weight = col("weight").cast("double")
    capacity = col("source_size") * max_epochs
    corpus_size, total_weight = weighted.agg(
        total(col("source_size")), total(weight)
    ).first()

    eligible = weighted.dropna(subset="weight").withColumn("full_at", capacity / weight)
    cumulative = RangePartitionedWindow.of(
        eligible, [], ["full_at", "source"]
    ).running_sums({"ceilings": capacity, "weights": weight})
    remaining_words = corpus_size * float(total_share) - (col("ceilings") - capacity)
    (level,) = cumulative.rows.agg(
        F.max(try_divide(remaining_words, total_weight - (col("weights") - weight)))
    ).first()
    target = least(capacity.cast("double"), zeroifnull(weight * (level or 0.0)))
    return weighted.select("source", "source_size", target.alias("target"))


def _exponential_key(key: Column, quality: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), key), 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return -log(uniform) / weight
