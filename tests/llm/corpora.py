"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri", "ok", "al"],
    "bb": ["sch", "ün", "ber", "ge", "zw", "eit", "pf", "ö"],
    "cc": ["да", "ни", "ло", "ст", "ве", "чу", "ря", "ок"],
}
# Column names that the operators use internally. Input columns with these names must pass through unchanged.
INTERNAL_COLUMN_NAMES = [
    "key",
    "row_key",
    "ROW_KEY_2",
    "digest",
    "rank",
    "lot",
    "piece",
    "start",
    "result",
    "count",
    "a.b",
]


def generate_text(seed, num_words, lang="aa"):
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            len(words) < 2, 1
        )
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return (doc_id, text) rows with null, empty, blank and long texts, null and duplicate IDs, and duplicate rows."""
    duplicate_text = generate_text("twice", 40)
    texts = [
        None,
        "",
        " \t\r\n",
        "12 !?",
        "word",
        "w" * 3000,
        generate_text("long", 250_000),
        "NUL\x00 é\u00a0É \U0001f600",
    ]
    unique_id_rows = list(enumerate(texts, first_id))
    duplicate_id_rows = [
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generate_text("same id", 30)),
    ]
    return [
        *unique_id_rows,
        *duplicate_id_rows,
        (None, duplicate_text),
        (None, generate_text("no id", 30)),
        (None, None),
        (-5, generate_text("negative", 30)),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text), (doc_id, text, lang) or (doc_id, text, lang, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions, "text")


def add_conflicting_columns(df, *output_cols):
    """Add columns whose names collide with internal columns and with the given output columns."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_cols)),
    )


def collect_and_check_conflicting_columns(df):
    """Collect ``df``, asserting that the pass-through columns are unchanged and that column names are unique."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def sort_by_id_and_text(rows):
    """Sort (doc_id, text) rows by ID and then by text, nulls last."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            (row[1] or "").encode(),
        ),
    )


def split_at_space(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()
