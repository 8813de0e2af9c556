"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from compsmith.queries import (
    canonical,
    end_to_end,
    ingestion,
    insights,
    marts,
    monitoring,
    quality,
    serving,
    star,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    end_to_end,
    ingestion,
    quality,
    canonical,
    marts,
    star,
    serving,
    insights,
    monitoring,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
