"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.steps import draws, rules, storage, summaries
from tillhouse.streaming import queries as streaming
from tillhouse.synthetic import queries as synthetic

_QUERY_MODULES = (
    plans,
    streaming,
    analytics,
    quality,
    synthetic,
    models,
    storage,
    rules,
    summaries,
    draws,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions by name. Each takes a SparkSession and an extract directory."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
