"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import queries as analytics
from wakeline.ingest import queries as ingest
from wakeline.learning import queries as learning
from wakeline.plans import queries as plans
from wakeline.quality import queries as quality
from wakeline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, plans, quality, analytics, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
