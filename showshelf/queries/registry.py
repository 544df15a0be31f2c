"""Registry mapping query names to query functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showshelf.queries import (
    analytics,
    dashboard,
    ingestion,
    recommendations,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingestion, warehouse, dashboard, analytics, recommendations, streams)

# All public functions defined in the query modules, in definition order.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
