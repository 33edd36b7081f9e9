"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    boards,
    copies,
    dashboards,
    feed,
    learning,
    live,
    sentiment,
    sketches,
    steps,
    subscriptions,
    tag_graph,
    totals,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    boards,
    copies,
    dashboards,
    feed,
    learning,
    live,
    sentiment,
    sketches,
    steps,
    subscriptions,
    tag_graph,
    totals,
    trends,
)


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules that takes ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
