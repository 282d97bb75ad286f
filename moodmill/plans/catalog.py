"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans import (
    datasets,
    features,
    holdout,
    logs,
    scoring,
    streams,
    text,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, in pipeline order from raw text to prediction logs."""
    return {
        name: member
        for module in (
            text,
            datasets,
            features,
            training,
            holdout,
            scoring,
            streams,
            logs,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
