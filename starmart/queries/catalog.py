"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    corrections,
    dimensions,
    estimates,
    groupings,
    loads,
    maintenance,
    orders,
    other_schema,
    quality,
    repairs,
    reports,
    streams,
)

_MODULES = (
    loads,
    dimensions,
    reports,
    repairs,
    corrections,
    quality,
    maintenance,
    orders,
    streams,
    groupings,
    estimates,
    other_schema,
)

# Every public function defined in one of these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
