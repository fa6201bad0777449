"""Convert boolean conditions to report flags and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from fleetroll.functions.predicates import equals
from fleetroll.functions.text import blank_to_null


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, or ``N`` if it is false or null."""
    return when(condition, "Y").otherwise("N")


def fleet_size_flag(count: Column, fleet_size: Column, exact: bool = False) -> Column:
    """Return ``y`` if ``count > fleet_size`` (``==`` when ``exact`` is set), otherwise ``n``."""
    return when(count == fleet_size if exact else count > fleet_size, "y").otherwise(
        "n"
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or null if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return blank_to_null(concat_ws(",", *labels))


def priority_label(
    primary_col: str, flag_cols: Sequence[str], fallback: Column | str
) -> Column:
    """Coalesce a non-blank ``primary_col``, the name of the first flag column set to Y, and ``fallback``."""
    flag_label = first_matching_label({flag: equals(flag, "Y") for flag in flag_cols})
    return coalesce(blank_to_null(primary_col), flag_label, fallback)


def cohort(enrolled_count: Column, own_class_count: Column) -> Column:
    """Classify a manager as a client, a class-only customer or a prospect."""
    return first_matching_label(
        {"client": enrolled_count > 0, "class_only": own_class_count > 0}, "prospect"
    )
