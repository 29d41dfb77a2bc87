"""Entry points for running each job and analysis on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data use a new
directory in shared scratch space. Where a result can be expressed in plain SQL, the matching
`*_sql` module provides a DuckDB reference query that the tests compare against.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "quality",
    "loading",
    "star",
    "deliveries",
    "maintenance",
    "streams",
    "analytics",
    "estimates",
    "steps",
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
