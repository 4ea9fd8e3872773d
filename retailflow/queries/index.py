"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retailflow.queries import (
    catalogue,
    estimates,
    feeds,
    kpis,
    landing,
    reports,
    runs,
    streams,
    unified,
)

QUERY_MODULES = (
    landing,
    feeds,
    catalogue,
    unified,
    kpis,
    runs,
    reports,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that take a session and an export folder, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "export_folder" in inspect.signature(member).parameters
    }
