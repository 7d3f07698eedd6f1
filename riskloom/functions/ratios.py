"""Percentages, odds and weighted means. Division by zero returns null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from riskloom.functions import as_column


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def percent_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from ``baseline`` to ``value``."""
    # Adding zero normalizes the -0.0 that a negative baseline can produce to 0.0.
    return percent(as_column(value) - as_column(baseline), baseline) + 0.0


def odds(positive_count: Column | str, total_count: Column | str) -> Column:
    """Return the ratio of positive to negative cases."""
    return try_divide(
        positive_count, as_column(total_count) - as_column(positive_count)
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: sum ``amount`` over rows matching ``where``, returning 0 instead of null if none match."""
    amount = as_column(amount)
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def weighted_mean(value: Column | str, weight: Column | str = "n") -> Column:
    """Aggregate function: return the mean of the non-null values, weighted by ``weight``."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(
        F.sum(value.cast("double") * weight), total(weight, value.isNotNull())
    )
