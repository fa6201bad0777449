"""Registry of the built-in queries and their equivalent reference SQL, where available."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "ingest.queries",
    "maintenance.queries",
    "quality.queries",
    "reports.queries",
    "matching.queries",
    "models.queries",
    "streaming.queries",
    "recipes.reading",
    "recipes.shaping",
    "recipes.joining",
    "recipes.grouping",
    "recipes.expressions",
)


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    modules = [import_module(f"fleetroll.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the available DuckDB reference SQL, keyed by query name. Tests check each query against its SQL.

    Statements are loaded from each package's ``sql`` directory; ``${name}`` includes another SQL file.
    """
    templates = {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in all_queries() if name in templates}
