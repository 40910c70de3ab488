"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables described in ``postmood.sources.tables``. Each ``x_sql``
module holds the DuckDB SQL equivalents of the queries in module ``x``, used as test references.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's query functions, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module_info.name.endswith("_sql"):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries[name] = function
    return queries
