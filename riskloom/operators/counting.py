"""Frequency tables, and the percentages, crosstabs and modes derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from riskloom.functions.ratios import percent, total
from riskloom.runtime import materialize


def count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per combination of ``keys``, including nulls, with its row count in ``n``."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def materialize_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Materialize the result of ``count_rows`` so that downstream operators share one scan of ``df``."""
    return materialize(count_rows(df, *keys))


def with_unit_counts(df: DataFrame) -> DataFrame:
    """Add ``n = 1`` so that raw rows can be used as a frequency table. Suits operators that read it only once."""
    return df.withColumn("n", lit(1))


def roll_up(counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a frequency table to a subset of its keys."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def stack_levels(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into a string column ``level``, so they can all be processed in one scan."""
    string_df = df.select(
        *keep, *[col(column).cast("string").alias(column) for column in columns]
    )
    return string_df.unpivot(list(keep), list(columns), name, "level")


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency table of each of ``columns``, treating null as a level."""
    return count_rows(stack_levels(df, columns), "column_name", "level")


def level_shares(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count of each level and its percentage of the column's non-null values."""
    unpivoted = stack_levels(counts, columns, keep=["n"]).dropna(subset="level")
    level_totals = materialize(roll_up(unpivoted, "column_name", "level"))
    column_totals = level_totals.groupBy("column_name").agg(F.sum("n").alias("filled"))
    return level_totals.join(broadcast(column_totals), "column_name").select(
        "column_name", "level", "n", percent("n", "filled").alias("share_pct")
    )


def crosstab(
    counts: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    levels: Mapping[str, Any],
) -> DataFrame:
    """Build a zero-filled contingency table. ``levels`` maps each output column name to a value of ``pivot_col``."""
    count_exprs = [
        total("n", col(pivot_col) == level).alias(name)
        for name, level in levels.items()
    ]
    return counts.groupBy(*group_cols).agg(*count_exprs)


def group_mode(counts: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the most frequent non-null value of each group, breaking ties by the lowest value.

    The result has the ``mode``, its frequency (``votes``), the group's non-null count (``donors``) and a ``tied`` flag.
    """
    value_counts = roll_up(
        counts.dropna(subset=value_col), *by, value_col
    ).withColumnRenamed(value_col, "_value")
    min_mode = "min(struct(-n, _value))._value"
    max_mode = "max(struct(n, _value))._value"
    return value_counts.groupBy(*by).agg(
        expr(f"{min_mode} AS mode"),
        expr("max(n) AS votes"),
        expr("sum(n) AS donors"),
        expr(f"{min_mode} != {max_mode} AS tied"),
    )
