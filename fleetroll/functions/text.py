"""Clean and normalize manually entered text for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    translate,
    trim,
    when,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
_SPACE = r"[\s\x1c-\x1f]"

# Cell values that represent null in source files. The entire cell must match.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, rf"(?U){_SPACE}+", " "))


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. The lookbehind keeps matching linear on long interior whitespace."""
    return regexp_replace(text, rf"(?U)\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label."""
    return lower(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a company name and keep only letters and digits, preserving accents."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def normalize_header(header: Column) -> Column:
    """Normalize a header stored in a column, using the rules of :func:`fleetroll.functions.names.normalize_name`."""
    return translate(lower(strip(header)), " ", "_")


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def token_to_null(cell: Column) -> Column:
    """Replace values that exactly match one of :data:`NULL_TOKENS` with null."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def sorted_join(values: Column, separator: str) -> Column:
    """Sort an array in code point order and join it into a string; null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), separator))
