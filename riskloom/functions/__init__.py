"""Column expressions that use only Spark's built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; expressions are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(identifier: str, mark: str = "`") -> str:
    """Quote and escape an identifier for safe use in SQL."""
    return mark + identifier.replace(mark, mark * 2) + mark
