"""Discover the predefined queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dayfold.queries import (
    documents,
    histories,
    learning,
    loading,
    mappings,
    monitoring,
    portfolio,
    quality,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    staging,
    loading,
    histories,
    documents,
    mappings,
    quality,
    monitoring,
    portfolio,
    learning,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose only required arguments are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
