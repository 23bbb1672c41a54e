"""Registry of the built-in queries and their reference SQL.

The reference SQL targets DuckDB, favours clarity over scalability, and is stored in the ``sql`` directory next to
each query's module. The tests validate every query against its reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = tuple(
    f"dealhouse.{package}.queries"
    for package in (
        "plans",
        "ingest",
        "warehouse",
        "maintenance",
        "forecasting",
        "reports",
        "streaming",
    )
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name. Each takes ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query's full result, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
