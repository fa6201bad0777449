"""Split CSV text into records and cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# A CSV field is an optional quoted section followed by unquoted text. An unclosed quote extends to the end of
# the file. Possessive quantifiers never backtrack, so a field of any length is matched in a single pass.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text with LF or CRLF line endings into records, skipping blank lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")


def split_csv_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cell values."""

    def unquote(field: Column) -> Column:
        content = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?+', "$1")
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, unquote)
