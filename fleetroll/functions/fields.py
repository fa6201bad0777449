"""Column expressions for the field maps of list items."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    element_at,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    replace,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)

from fleetroll.functions.text import blank_to_null

# The list service's escape sequence for a space in a field name.
ENCODED_SPACE = "_x0020_"
# Internal metadata fields of the list service.
SYSTEM_FIELDS = ("FolderChildCount", "Edit", "_ComplianceFlags")


def decode_name(name: Column) -> Column:
    """Replace encoded spaces in a field name with underscores, leaving other escape sequences unchanged."""
    return replace(name, lit(ENCODED_SPACE), lit("_"))


def decode_field_names(fields: Column | str) -> Column:
    """Decode the map keys, keeping the last value when decoded keys collide."""
    return _last_value_per_name(
        transform(map_keys(fields), decode_name), map_values(fields)
    )


def deduplicate_map_keys(fields: Column | str) -> Column:
    """Deduplicate map keys repeated in the source JSON object, keeping the last value."""
    return _last_value_per_name(map_keys(fields), map_values(fields))


def drop_fields(fields: Column | str, names: Iterable[str] = SYSTEM_FIELDS) -> Column:
    """Remove the given keys from the map."""
    return map_filter(fields, lambda name, _: ~name.isin(*names))


def get_field_text(fields: Column | str, name: str) -> Column:
    """Return a field's value, or null if it is missing, null or empty."""
    return blank_to_null(try_element_at(fields, lit(name)))


def _last_value_per_name(names: Column, values: Column) -> Column:
    def build_map(keys: Column) -> Column:
        unique_keys = array_distinct(keys)
        last_values = transform(
            unique_keys,
            lambda key: element_at(
                values, -array_position(reverse(keys), key).cast("int")
            ),
        )
        has_no_duplicates = size(unique_keys) == size(keys)
        return map_from_arrays(
            unique_keys, when(has_no_duplicates, values).otherwise(last_values)
        )

    # Bind the names to a lambda variable so they are evaluated once instead of at every reference.
    return transform(array(names), build_map)[0]
