"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallystar.queries import (
    custom_tables,
    extracts,
    loads,
    predictions,
    quality,
    reports,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, folder)`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            extracts,
            custom_tables,
            quality,
            reports,
            predictions,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
