"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    audit,
    cleaning,
    csv_files,
    dashboards,
    estimates,
    models,
    naming,
    products,
    reports,
    trends,
    upkeep,
)

_QUERY_MODULES = (
    dashboards,
    csv_files,
    cleaning,
    reports,
    upkeep,
    audit,
    trends,
    products,
    naming,
    estimates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_sql_statement(name: str) -> str | None:
    """Return a query's reference DuckDB statement, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
