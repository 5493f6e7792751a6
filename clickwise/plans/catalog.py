"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwise.plans import (
    evaluation,
    explanation,
    features,
    ingestion,
    preparation,
    profiling,
    streams,
    training,
)

PLAN_MODULES = (
    ingestion,
    profiling,
    preparation,
    features,
    training,
    evaluation,
    explanation,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in ``PLAN_MODULES``, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
