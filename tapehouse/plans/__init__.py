"""Built-in queries. Each takes a SparkSession and a ``Dataset`` directory and returns a DataFrame.

A query that writes tables also takes a lakehouse ``root`` and returns the rows read back from it.
Rerunning it on the same root resumes from the saved progress. If no root is given, a new one is
created in the cluster's shared directory.

Unless a query states otherwise, timestamps and dates are UTC; windows are five minutes long,
epoch-aligned and end-exclusive; strings are compared exactly; and rows are not deduplicated.

Next to each query, a constant ending in ``_SQL`` holds the equivalent DuckDB SQL for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")]
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if not name.startswith("_") and _is_query(member)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
