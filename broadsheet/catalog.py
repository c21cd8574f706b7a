"""Catalog of built-in queries: every public function with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "jobs", "streaming", "models")


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, ordered by package, module and name."""
    queries = {}
    for package in (import_module(f"broadsheet.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
