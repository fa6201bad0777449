"""Column expressions for text processing. Whitespace and case handling are ASCII-only."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    translate,
)

_SPACE = r"\x20\x09-\x0D"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # The pattern skips single spaces, which account for nearly all runs.
    return regexp_replace(text, rf"[{_SPACE}](?:[{_SPACE}]+|(?<!\x20))", " ")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"[^{_SPACE}]+")).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_rows(rows: list[dict]) -> Column:
    """Return a generator column of literal rows, for building a small table without running Python on the executors."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
