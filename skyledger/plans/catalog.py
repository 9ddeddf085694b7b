"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    changes,
    climate,
    dashboard,
    estimates,
    ingest,
    loads,
    models,
    quality,
    spatial,
    streams,
    views,
)

_TOPIC_MODULES = (
    views,
    loads,
    ingest,
    streams,
    dashboard,
    climate,
    quality,
    changes,
    spatial,
    models,
    estimates,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
