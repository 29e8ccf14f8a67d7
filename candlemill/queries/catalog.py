"""Named query discovery for the CLI and tests."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    bars,
    features,
    indicators,
    ingest,
    metrics,
    models,
    signals,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            bars,
            indicators,
            features,
            metrics,
            models,
            signals,
            streams,
        )
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
