"""Catalog of named report queries that run over a directory of archived tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from citytally import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, keyed by name."""
    packages = [
        package.name for package in pkgutil.iter_modules(plans.__path__, "plans.")
    ]
    modules = [
        import_module(f"citytally.{name}.queries") for name in [*packages, "streaming"]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
