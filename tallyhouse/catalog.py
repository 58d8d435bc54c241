"""Query registry built from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "models",
    "quality",
    "ingest",
    "analytics",
    "plans",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of input tables."""
    return {
        name: query
        for module in (
            import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
