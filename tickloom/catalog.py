"""Registry of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "indicators",
    "signals",
    "market",
    "quality",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Discover the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""
    modules = (import_module(f"tickloom.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
