"""Helpers for column names derived from headers or data, which may contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

BLANK_NAME = "(blank)"


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping special characters."""
    return col(quoted(name))


def normalize_name(name: str) -> str:
    """Strip and lowercase a name and replace each space with an underscore, preserving dots and accents."""
    return "_".join(name.strip().split(" ")).lower()


def make_names_unique(names: Iterable[str], ignore_case: bool = True) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3``, etc. and replace empty names with a placeholder."""
    key_func = str.lower if ignore_case else str
    seen: dict[str, str] = {}
    for name in names:
        base_name = candidate = name or BLANK_NAME
        suffix = 1
        while key_func(candidate) in seen:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        seen[key_func(candidate)] = candidate
    return list(seen.values())
