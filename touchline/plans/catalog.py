"""Registry of built-in queries for the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (
    analytics,
    contexts,
    ingest,
    metrics,
    models,
    reports,
    streams,
    summaries,
    text_index,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        streams,
        metrics,
        summaries,
        text_index,
        contexts,
        reports,
        analytics,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
