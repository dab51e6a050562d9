"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cofollow.queries import (
    broadcast_reports,
    calendar_labels,
    estimates,
    flagging,
    follow_log,
    graph_measures,
    ingest,
    list_reports,
    models,
    other_lists,
    publishing,
    streams,
    user_reports,
    user_upkeep,
    weekly_lists,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    user_upkeep,
    flagging,
    follow_log,
    weekly_lists,
    publishing,
    other_lists,
    list_reports,
    user_reports,
    broadcast_reports,
    calendar_labels,
    streams,
    graph_measures,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
