"""Discovery of named queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barloom import plans


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    topics = [
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    ]
    modules = [import_module(f"{plans.__name__}.{topic}.queries") for topic in topics]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
