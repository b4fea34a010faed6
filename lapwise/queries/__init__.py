"""Entry points that run each job on a dataset directory, as functions of ``(spark, data_dir)``.

The dataset is read-only: jobs that write tables use a new scratch directory. Where a result can be
expressed in SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query, and
the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}") for m in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and function.__annotations__ == _QUERY_SIGNATURE
    }
