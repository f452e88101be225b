"""Registry of named queries: functions that take a SparkSession and a directory of input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "sources",
    "sinks",
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
    "operators",
)


def queries(*packages: str) -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module (all packages by default)."""
    modules = [
        importlib.import_module(f"brackish.{name}.queries")
        for name in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
