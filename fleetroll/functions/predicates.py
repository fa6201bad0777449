"""Null-safe row predicates shared by the reports. Each evaluates to true or false, never null."""

from pyspark.sql import Column

from fleetroll.config import FOCUS_BUILD_COUNTRY, OFFER_STATUS, OWN_CLASS
from fleetroll.functions.names import named


def equals(column: str, value: object) -> Column:
    """Compare a column to a value with null-safe equality, so the negated predicate keeps null rows."""
    return named(column).eqNullSafe(value)


def is_offer() -> Column:
    """Check whether the ship has a pending contract offer and is not yet enrolled."""
    return equals("status", OFFER_STATUS)


def is_enrolled() -> Column:
    """Check whether the ship's status is null or anything other than the offer status."""
    return ~is_offer()


def is_own_class() -> Column:
    """Check whether the seller is the ship's class society."""
    return equals("class1", OWN_CLASS)


def is_japan_built() -> Column:
    """Check whether the ship was built in ``FOCUS_BUILD_COUNTRY``."""
    return equals("cob", FOCUS_BUILD_COUNTRY)


def is_deletion() -> Column:
    """Check whether the change deletes the ship from the fleet list. All other changes are upserts."""
    return equals("change_kind", "delete")
