"""Catalog of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "reports",
    "features",
    "models",
    "evaluation",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and data directory and returns a DataFrame."""
    modules = [import_module(f"tillwatch.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
