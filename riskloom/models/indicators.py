"""Sparse one-hot encoding for models that store their parameters in a table with one row per categorical level.

Free-text columns have unbounded cardinality, so no dense vector is built. Instead, each row lists the names of its
active indicators, and their parameters are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    length,
    lit,
    sha2,
    when,
)

from riskloom.operators.joins import Lookup

_MAX_LEVEL_NAME_LENGTH = 64


def indicator_names(baselines: Mapping[str, object]) -> list[Column]:
    """Return the name of the row's active indicator for each column, such as ``job=retired``.

    The name is null for null values and for the column's baseline level, if any. Long levels are named by their hash.
    """

    def build_name(column: str, baseline: object) -> Column:
        level = col(column).cast("string")
        readable, hashed = concat(lit(f"{column}="), level), concat(
            lit(f"{column}#"), sha2(level, 256)
        )
        indicator_name = when(
            length(level) <= _MAX_LEVEL_NAME_LENGTH, readable
        ).otherwise(hashed)
        return when(~col(column).eqNullSafe(baseline), indicator_name)

    return [build_name(column, baseline) for column, baseline in baselines.items()]


def with_parameters(
    df: DataFrame, names: list[Column], table: Lookup, value_col: str
) -> DataFrame:
    """Add a ``parameters`` array with the ``value_col`` of each indicator that matches a ``feature`` in ``table``."""
    param_cols = [f"_parameter_{i}" for i in range(len(names))]
    joined = df
    for name, column in zip(names, param_cols, strict=True):
        joined = table.join(joined.withColumn("feature", name)).select(
            *joined.columns, col(value_col).alias(column)
        )
    return joined.select(
        *df.columns, array_compact(array(*param_cols)).alias("parameters")
    )
