"""Query registry for the CLI and for tools that run every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanecast.plans import (
    dashboard,
    decisions,
    delivery,
    demand,
    estimates,
    evidence,
    facts,
    fitted,
    follow_up,
    publication,
)
from lanecast.streaming import queries as incremental

QUERY_MODULES = (
    facts,
    delivery,
    demand,
    decisions,
    evidence,
    dashboard,
    estimates,
    publication,
    fitted,
    follow_up,
    incremental,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
