"""Predefined queries that run every job and study on the tables of a spoken-word archive.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that persist
data write to a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in this package's modules, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
