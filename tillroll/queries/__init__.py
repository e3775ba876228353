"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and that directory, and returns a DataFrame with amounts as doubles. Queries that run a
job write to ``output``, or to a temporary directory if none is given. Each module has a companion ``_sql`` module with
the equivalent DuckDB SQL, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import analysis, cleaning, publishing, reports, storage


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (cleaning, storage, reports, analysis, publishing)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
