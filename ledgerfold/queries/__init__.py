"""Built-in queries. Each takes a session and a directory of billing tables or a ``LedgerPlan``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_TOPIC_MODULES = (
    "runs",
    "revenue",
    "allocation",
    "discounts",
    "ledger",
    "controls",
    "analytics",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in _TOPIC_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
