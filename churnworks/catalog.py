"""Catalog of built-in queries: the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnworks.analytics import queries as analytics
from churnworks.incremental import queries as incremental
from churnworks.layers import queries as layers
from churnworks.modeling import queries as modeling
from churnworks.plans import queries as plans
from churnworks.quality import queries as quality
from churnworks.streaming import queries as streaming
from churnworks.synthetic import queries as synthetic

type Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    analytics,
    incremental,
    layers,
    modeling,
    plans,
    quality,
    streaming,
    synthetic,
)


def get_builtin_queries() -> dict[str, Query]:
    """Return queries by name. Each takes a session and dataset path (see `sources.dataset`)."""
    return {
        name: query_fn
        for module in _MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
