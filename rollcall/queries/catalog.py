"""Discover the predefined queries and look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from rollcall import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function in this package that takes ``(spark, data_dir)``, by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return queries_by_name


def get_expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    return (
        vars(import_module(module_name)).get(query.__name__.upper())
        if find_spec(module_name)
        else None
    )
