"""Catalog of jobs and analyses on the standard tables, each a function of `(spark, data_dir)`.

Queries that write data use a new path under the session's shared directory and return the written
rows. Where the result can be expressed in SQL, the query is paired with an independent reference
implementation in DuckDB SQL, which the tests compare it against.
"""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from viewcrest.queries import (
    blacklist,
    incremental,
    models,
    quality,
    rankings,
    report,
    scheduling,
    streams,
    traffic,
)

MODULES = (
    report,
    scheduling,
    quality,
    blacklist,
    incremental,
    rankings,
    traffic,
    streams,
    models,
)

Query = Callable[[SparkSession, str], DataFrame]


def build_query_catalog(modules: Sequence[ModuleType] = MODULES) -> dict[str, Query]:
    """Return the public query functions defined in `modules`, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
