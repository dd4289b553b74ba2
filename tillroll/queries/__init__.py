"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables defined in :mod:`tillroll.sources.datasets`. Queries that
write output use a new directory under ``spark.checkpoint.dir`` and return the written data. To
choose the output location, call the job in :mod:`tillroll.plans` or :mod:`tillroll.streaming`.

For a query ``name``, the constant ``NAME_SQL`` holds the equivalent DuckDB SQL over views named
after the input tables. This SQL favours readability over scalability.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries (the public functions of this package's topic modules), keyed by name."""
    topics = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "common"
    ]
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in topics]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
