"""Registry of predefined queries for the CLI and notebooks."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "reports",
    "analytics",
    "quality",
    "models",
    "operators",
    "functions",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name.

    Each function takes a SparkSession and an input table directory.
    """
    modules = (
        importlib.import_module(f"orderloom.{package}.queries") for package in _PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
