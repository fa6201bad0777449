"""License notice detection at any position in a text, using only built-in DataFrame functions.

Overlapping windows of each text are MinHashed, and a notice becomes a candidate when it collides with a window in any
LSH band. Candidates are verified exactly: the surrounding words must contain a given fraction of the notice's shingles.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from fleetroll.llm.license_notices import NOTICES
from fleetroll.llm.rows import KeyedRows, checkpoint_to_storage
from fleetroll.llm.texts import literal_rows, text_or_empty
from fleetroll.operators.batching import ensure_parallelism

# An edited notice may be up to this many times as long as its original.
_WINDOW_STRETCH_FACTOR = 2


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings, including the containment threshold and maximum false negative rate. Sizes are in words."""

    containment: float = 0.8
    miss_probability: float = 1e-4
    shingle: int = 3
    window: int = 10

    def __post_init__(self):
        if not (
            0 < self.containment <= 1
            and 0 < self.miss_probability < 1
            and 1 <= self.shingle < self.window
        ):
            raise ValueError(
                "Shares must lie between 0 and 1, and a window must be longer than a shingle."
            )

    @property
    def window_shingles(self) -> int:
        """Number of shingles per window. Also the window stride, so every shingle falls entirely within a window."""
        return self.window - self.shingle + 1

    def collision_probability(self, notice_shingles: int) -> float:
        """Return a lower bound on the probability that one band retrieves a match, regardless of edit positions.

        The notice's minimum-hash shingle must be present in the text and also be the minimum of its window. Each band
        has one MinHash: a short notice covers little of a window, and extra rows would compound this low probability.
        """
        return (
            self.containment
            * notice_shingles
            / (notice_shingles + self.window_shingles - 1)
        )

    def bands(self, notice_shingles: int) -> int:
        """Return the number of bands a notice needs. Longer notices need fewer, which limits false positives."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-self.collision_probability(notice_shingles))
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    config: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Add ``license_matches`` to every row, along with the ``license`` and ``containment`` of the best match.

    Matches are (license, containment, word) structs, ranked by highest containment, then longest notice, then name.
    ``word`` is the zero-based word offset in the text of a window that matched. A match is dropped if a higher-ranked
    one covers all of its shingles, as happens with two versions of a license. Case and punctuation are ignored.

    Unmatched texts, including null and empty ones, get an empty array and a null license and containment. Duplicate
    rows and null ids are scanned normally, and empty input returns an empty result. ``notices`` is held on the driver
    and broadcast; a notice shorter than one shingle raises ``ValueError``.
    """
    templates = checkpoint_to_storage(
        _build_templates(docs.sparkSession, notices, config)
    )
    shingle_counts = [
        size for (size,) in templates.select(F.size("shingles")).distinct().collect()
    ]
    if min(shingle_counts) == 0:
        raise ValueError(f"Every notice needs at least {config.shingle} words.")
    bands_by_size = {size: config.bands(size) for size in shingle_counts}

    keyed = KeyedRows.of(docs)
    texts = ensure_parallelism(keyed.select("text")).select(
        "key", _tokenize(text_or_empty()).alias("words")
    )
    collisions = _compute_window_bands(texts, max(bands_by_size.values()), config).join(
        broadcast(_compute_template_bands(templates, bands_by_size, config)), "minhash"
    )
    excerpt_start = greatest(col("word") - col("reach"), lit(0))
    excerpt = F.slice(
        "words",
        excerpt_start + 1,
        col("word") + config.window + col("reach") - excerpt_start,
    )
    # Checkpoint to keep exact verification out of the codegen loop over windows and bands.
    candidates = checkpoint_to_storage(
        collisions.select("key", "template", "word", excerpt.alias("excerpt"))
    )

    matches = _select_best_matches(_verify_candidates(candidates, templates, config))
    scanned = keyed.attach(matches).withColumn(
        "license_matches", coalesce("license_matches", array())
    )
    best_match = get("license_matches", 0)
    return scanned.withColumns(
        {"license": best_match["license"], "containment": best_match["containment"]}
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column, size: int) -> Column:
    """Return the distinct shingles of ``size`` words as space-separated strings."""
    first_words = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return array_distinct(
        transform(
            first_words, lambda _, i: array_join(F.slice(words, i + 1, size), " ")
        )
    )


def _shingle_hash(words: Column, start: Column | int, size: int) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(size)))


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], config: BandingConfig
) -> DataFrame:
    entries = [(name, notice) for name in sorted(notices) for notice in notices[name]]
    if not entries:
        raise ValueError("There is no notice to look for.")
    rows = [
        {"template": index, "license": name, "notice": notice}
        for index, (name, notice) in enumerate(entries)
    ]
    tokenized = (
        spark.range(1)
        .select(literal_rows(rows))
        .withColumn("words", _tokenize(col("notice")))
    )
    shingles = _shingles(col("words"), config.shingle)
    search_radius = F.size("words") * _WINDOW_STRETCH_FACTOR
    return tokenized.select(
        "template", "license", shingles.alias("shingles"), search_radius.alias("reach")
    )


def _compute_template_bands(
    templates: DataFrame, bands_by_size: Mapping[int, int], config: BandingConfig
) -> DataFrame:
    num_bands = map_from_arrays(
        lit(list(bands_by_size)), lit(list(bands_by_size.values()))
    )[F.size("shingles")]
    shingle_hash = _shingle_hash(split("shingle", " "), 0, config.shingle)
    return (
        templates.withColumn("band", explode(sequence(lit(1), num_bands)))
        .withColumn("shingle", explode("shingles"))
        .groupBy("template", "reach", "band")
        .agg(F.min(xxhash64("band", shingle_hash)).alias("minhash"))
        .drop("band")
    )


def _compute_window_bands(
    texts: DataFrame, num_bands: int, config: BandingConfig
) -> DataFrame:
    """Return (key, words, word, minhash) for each window and band. These rows exist only within one codegen loop."""
    last_shingle_start = greatest(F.size("words") - config.shingle, lit(0))
    hashes = {
        f"shingle_{offset}": _shingle_hash(
            col("words"), col("word") + offset, config.shingle
        )
        for offset in range(config.window_shingles)
    }
    return (
        texts.withColumn(
            "word",
            explode(sequence(lit(0), last_shingle_start, lit(config.window_shingles))),
        )
        .withColumns(hashes)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            "key",
            "words",
            "word",
            least(*(xxhash64("band", name) for name in hashes)).alias("minhash"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, config: BandingConfig
) -> DataFrame:
    """Return the best verified match per text and license, as a struct that sorts better matches first."""
    joined = candidates.distinct().join(broadcast(templates), "template")
    overlaps = joined.withColumn(
        "found", array_intersect("shingles", _shingles(col("excerpt"), config.shingle))
    )
    scored = overlaps.withColumn("containment", F.size("found") / F.size("shingles"))
    sort_keys = -col("containment"), -F.size("shingles"), "license", "word"
    return (
        scored.where(col("containment") >= config.containment)
        .groupBy("key", "license")
        .agg(F.min(struct(*sort_keys, "containment", "found")).alias("match"))
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    def is_not_subsumed(match: Column, index: Column) -> Column:
        better_matches = F.slice("ranked", 1, index)
        return forall(
            better_matches,
            lambda other: F.size(array_except(match["found"], other["found"])) > 0,
        )

    def format_match(match: Column) -> Column:
        return struct(
            *(match[name].alias(name) for name in ("license", "containment", "word"))
        )

    ranked = verified.groupBy("key").agg(
        sort_array(collect_list("match")).alias("ranked")
    )
    return ranked.select(
        "key",
        transform(F.filter("ranked", is_not_subsumed), format_match).alias(
            "license_matches"
        ),
    )
