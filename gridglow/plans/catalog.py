"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridglow.plans import (
    activity,
    areas,
    authors,
    delivery,
    heat,
    learning,
    locations,
    regions,
    streams,
    words,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    locations,
    activity,
    streams,
    regions,
    heat,
    words,
    authors,
    delivery,
    areas,
    zones,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
