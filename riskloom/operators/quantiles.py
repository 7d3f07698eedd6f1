"""Exact quantiles, summary statistics and IQR-based outlier detection.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module instead
uses distributed cumulative counts to find the two values on either side of each quantile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from riskloom.functions import as_column, quoted
from riskloom.functions.ratios import percent, total, weighted_mean
from riskloom.operators.counting import roll_up, materialize_counts
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import add_running_counts

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}
# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def summarize(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    scale: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``lowest``, ``highest`` and quantiles per group, ignoring nulls.

    Quantiles are exact, with linear interpolation between adjacent values. If given, ``scale`` transforms the
    values first and must be monotonically increasing, such as a logarithm.
    """
    non_null_counts = roll_up(counts.dropna(subset=value_col), *by, value_col)
    scaled_df = non_null_counts.withColumn(
        "_x", scale(col(value_col)) if scale else col(value_col)
    )
    ranked_df = add_running_counts(
        scaled_df, value_col, {"_rank": "n", "_sum": F.expr("double(_x) * n")}, by
    )
    stat_exprs = {
        "n": "coalesce(sum(n), 0)",
        "mean": "max(_sum_total / _rank_total)",
        "std": "sqrt(try_divide(sum(pow(_x - _sum_total / _rank_total, 2) * n), sum(n) - 1))",
        "lowest": "min(_x)",
        **{
            name: _quantile_expr(probability) for name, probability in quantiles.items()
        },
        "highest": "max(_x)",
    }
    return ranked_df.groupBy(*by).agg(
        *[F.expr(f"{expr} AS {quoted(name)}") for name, expr in stat_exprs.items()]
    )


def compute_moments(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``summarize`` statistics without quantiles, which avoids ranking the values."""
    non_null_counts = counts.dropna(subset=value_col)
    with_mean_df = join_group_stats(
        non_null_counts,
        non_null_counts.groupBy(*by).agg(weighted_mean(value_col).alias("_mean")),
        by,
    )
    sum_of_squares = F.sum(F.pow(col(value_col) - col("_mean"), 2) * col("n"))
    return with_mean_df.groupBy(*by).agg(
        total("n").alias("n"),
        F.max("_mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )


def _quantile_expr(probability: float) -> str:
    """Build a SQL aggregate that interpolates between the two ranked values on either side of a quantile."""
    # Decimal arithmetic makes 0.33 * 100 exactly 33; floating-point error could put the position on either side.
    position = f"({probability}BD * (_rank_total - 1))"
    lower = f"min(double(_x)) FILTER (WHERE _rank > floor({position}))"
    upper = f"min(double(_x)) FILTER (WHERE _rank > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max(double({position} % 1))"


def with_fences(
    summary_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, computed from the ``q1`` and ``q3`` columns."""
    margin = (col("q3").cast("double") - col("q1")) * iqr_multiplier
    return summary_df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


@dataclass(frozen=True)
class DistributionStats:
    """A column's count, min, max, quartiles and fences. All but ``n`` are None if it has no non-null values."""

    n: int
    lowest: float | None
    lower_fence: float | None
    q1: float | None
    q2: float | None
    q3: float | None
    upper_fence: float | None
    highest: float | None

    @property
    def quartile_cuts(self) -> tuple[float | None, ...]:
        """Cut points for four bins, with outliers included in the first and last."""
        return self.q1, self.q2, self.q3

    @property
    def fence_cuts(self) -> tuple[float | None, ...]:
        """Cut points for six bins, with separate bins for low and high outliers."""
        return self.lower_fence, *self.quartile_cuts, self.upper_fence

    def within_fences(self, value_col: Column | str) -> Column:
        """Return a predicate that is true for values between the outlier fences, inclusive."""
        return as_column(value_col).between(self.lower_fence, self.upper_fence)


def compute_distribution_stats(
    counts: DataFrame,
    value_col: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
    scale: Callable[[Column], Column] | None = None,
) -> DistributionStats:
    """Collect a column's distribution statistics to the driver, so filters that use them can be pushed down."""
    summary_df = with_fences(
        summarize(counts, value_col, scale=scale), iqr_multiplier
    ).drop("mean", "std")
    return DistributionStats(**summary_df.first().asDict())


def flag_outliers(
    df: DataFrame, value_col: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``is_outlier``, which is true for values strictly outside the fences and null for null values."""
    return df.withColumn(
        "is_outlier",
        ~compute_distribution_stats(
            materialize_counts(df, value_col), value_col, iqr_multiplier
        ).within_fences(value_col),
    )


def remove_outliers(
    df: DataFrame, value_col: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows where ``value_col`` is non-null and within the fences."""
    return (
        flag_outliers(df, value_col, iqr_multiplier)
        .filter(~col("is_outlier"))
        .drop("is_outlier")
    )


def summarize_outliers(
    counts: DataFrame, value_col: str, stats: DistributionStats
) -> DataFrame:
    """Return one row with the quartiles, fences, low and high outlier counts, and outlier mean and median."""
    outliers_df = counts.filter(~stats.within_fences(value_col))
    tail_counts = outliers_df.agg(
        total("n", col(value_col) < stats.lower_fence).alias("n_below"),
        total("n", col(value_col) > stats.upper_fence).alias("n_above"),
    )
    stat_names = (*QUARTILES, "lower_fence", "upper_fence")
    return join_group_stats(
        summarize(outliers_df, value_col, quantiles=MEDIAN), tail_counts, ()
    ).select(
        lit(stats.n).cast("bigint").alias("n"),
        *[lit(getattr(stats, name)).cast("double").alias(name) for name in stat_names],
        "n_below",
        "n_above",
        percent(col("n_below") + col("n_above"), lit(stats.n)).alias("outlier_pct"),
        col("mean").alias("outlier_mean"),
        col("median").alias("outlier_median"),
    )


def compute_box_plot_stats(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count."""
    fences_df = with_fences(summarize(counts, value_col, by).select(*by, *QUARTILES))
    is_inlier = col(value_col).between(col("lower_fence"), col("upper_fence"))
    return (
        join_group_stats(counts.dropna(subset=value_col), fences_df, by)
        .groupBy(*by)
        .agg(
            total("n").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            total("n", ~is_inlier).alias("n_outliers"),
        )
    )


def compute_approx_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str], relative_error: float
) -> DataFrame:
    """Compute approximate quartiles and fences per group in a single pass.

    Each quartile is a value from the group whose rank is off by at most ``relative_error`` times the group size.
    """
    percentiles = percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / relative_error)
    )
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    return with_fences(
        df.dropna(subset=value_col).groupBy(*by).agg(count("*").alias("n"), *quartiles)
    )
