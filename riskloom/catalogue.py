"""Registry of the library's reports and jobs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from riskloom import plans, streaming

EntryPoint = Callable[..., DataFrame]


def entry_points() -> dict[str, EntryPoint]:
    """Discover the public functions in ``plans`` and ``streaming`` whose first parameters are ``spark, tables``."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                takes_tables = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "tables",
                ]
                if (
                    takes_tables
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry


def equivalent_sql(entry_point: EntryPoint) -> str | None:
    """Return the DuckDB query that produces the same rows as an entry point, or None if it has no SQL equivalent."""
    package = entry_point.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{entry_point.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
