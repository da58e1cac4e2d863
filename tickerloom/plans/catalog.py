"""Registry of the predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    archives,
    brokers,
    listings,
    prices,
    quotes,
    reports,
    screening,
    statements,
    summaries,
)

_QUERY_MODULES = (
    listings,
    quotes,
    screening,
    prices,
    statements,
    summaries,
    reports,
    brokers,
    archives,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
