"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables described in :mod:`vintagelake.sources.tables`. Queries that land
files or write tables do so in a new lake under ``spark.checkpoint.dir``. To work with a persistent lake,
call the underlying functions in ``plans``, ``streaming`` and ``analytics`` directly.

Queries that trigger Spark jobs when called are decorated with ``tuned``. All preserve the caller's session settings.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vintagelake.queries import bronze, history, jobs, quality, streams, sync


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (jobs, sync, bronze, quality, history, streams)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
