"""Significance tests whose p-values stay accurate far into the tail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskloom.functions.ratios import total
from riskloom.functions.statistics import (
    chi_square_tail,
    two_sided_normal_tail,
    zero_below,
)
from riskloom.operators.counting import count_rows
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.rates import Outcome

SIGNIFICANCE_LEVEL = 0.05


def add_expected_counts(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``expected_<column>``, the expected counts under independence, to a ``crosstab`` result."""
    margins = table.groupBy(*by).agg(
        *[F.sum(name).alias(f"expected_{name}") for name in columns]
    )
    row_total = reduce(add, map(col, columns)).cast("double")
    grand_total = reduce(add, [col(f"expected_{name}") for name in columns])
    expected = {
        f"expected_{name}": try_divide(row_total * col(f"expected_{name}"), grand_total)
        for name in columns
    }
    return join_group_stats(table, margins, by).withColumns(expected)


def chi_square_test(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's test of independence on the result of ``add_expected_counts``, once per ``by`` group.

    Empty columns add no degrees of freedom. Yates's continuity correction is applied with exactly one
    degree of freedom. With zero degrees of freedom, the statistic is 0 and the p-value is 1.
    """

    def compute_statistic(correction: float) -> Column:
        terms = []
        for name in columns:
            expected = col(f"expected_{name}")
            deviation = greatest(F.abs(col(name) - expected) - correction, lit(0.0))
            terms.append(total(try_divide(deviation * deviation, expected)))
        return reduce(add, terms)

    n_nonempty_columns = reduce(
        add, [(total(name) > 0).cast("int") for name in columns]
    )
    dof = greatest(count("*") - 1, lit(0)) * greatest(n_nonempty_columns - 1, lit(0))
    results = table.groupBy(*by).agg(
        reduce(add, map(total, columns)).alias("n"),
        when(dof == 0, 0.0)
        .when(dof == 1, compute_statistic(0.5))
        .otherwise(compute_statistic(0.0))
        .alias("chi_square"),
        dof.cast("int").alias("dof"),
    )
    p_value = zero_below(chi_square_tail("chi_square", "dof"))
    return results.withColumn("p_value", when(col("dof") == 0, 1.0).otherwise(p_value))


def adjacent_z_tests(bins: DataFrame, outcome: Outcome) -> DataFrame:
    """Run a pooled two-proportion z-test at each inner ``edge`` of the small ``compute_bin_rates`` result."""
    window = Window.orderBy("hi")
    below_col = f"{outcome.count}_below"
    above_col = f"{outcome.count}_above"
    pairs = bins.select(
        col("hi").alias("edge"),
        col("n").alias("n_below"),
        col(outcome.count).alias(below_col),
        lead("n").over(window).alias("n_above"),
        lead(outcome.count).over(window).alias(above_col),
    ).dropna(subset="n_above")
    pooled_rate = try_divide(
        col(below_col) + col(above_col), col("n_below") + col("n_above")
    )
    rate_diff = try_divide(below_col, "n_below") - try_divide(above_col, "n_above")
    z = try_divide(
        rate_diff,
        _standard_error(pooled_rate * (1 - pooled_rate), "n_below", "n_above"),
    )
    return pairs.withColumn("z", z).withColumn(
        "p_value", zero_below(two_sided_normal_tail("z"))
    )


def compute_rank_sums(
    df: DataFrame, value_col: str, group_col: str, levels: Sequence[Any]
) -> DataFrame:
    """Rank the rows of the given groups jointly by ``value_col``, assigning ties their average rank.

    Returns one row per observed group with ``n``, ``rank_sum`` and ``rank_squares``, using ranks centred
    on the overall mean rank. Centring builds the tie correction into the sum of squares and avoids
    catastrophic cancellation in the test statistics.
    """
    counts = count_rows(
        df.dropna(subset=value_col).filter(col(group_col).isin(*levels)),
        value_col,
        group_col,
    )
    # Each collected list is bounded: at most one entry per level in ``levels``.
    ties = counts.groupBy(value_col).agg(
        F.sum("n").alias("size"), collect_list(struct(group_col, "n")).alias("members")
    )
    ranked = add_running_totals(ties, [value_col], {"reached": "size"})
    centred_rank = (col("reached") * 2 - col("size") - col("reached_total")) / 2
    return (
        ranked.select(centred_rank.alias("rank"), inline("members"))
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("rank") * col("n")).alias("rank_sum"),
            F.sum(F.pow("rank", 2) * col("n")).alias("rank_squares"),
        )
    )


def kruskal_wallis(rank_sums: DataFrame) -> DataFrame:
    """Run the Kruskal-Wallis test on ``compute_rank_sums`` output. Null for one group or if all values tie."""
    between_group_ss = F.sum(F.pow("rank_sum", 2) / col("n"))
    h = try_divide((F.sum("n") - 1) * between_group_ss, F.sum("rank_squares"))
    result = rank_sums.agg(
        total("n").alias("n"),
        count("*").cast("int").alias("n_groups"),
        when(count("*") > 1, h).alias("h"),
    )
    return result.withColumn(
        "p_value", zero_below(chi_square_tail("h", col("n_groups") - 1))
    )


def dunn_test(
    rank_sums: DataFrame, group_col: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Dunn's test with Bonferroni correction on each pair of groups in ``compute_rank_sums`` output."""
    window = Window.orderBy(group_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_b = struct(
        col(group_col).alias(f"{group_col}_b"),
        col("n").alias("n_b"),
        col("rank_sum").alias("sum_b"),
    )
    k = count("*").over(full_window)
    pairs = rank_sums.select(
        col(group_col).alias(f"{group_col}_a"),
        col("n").alias("n_a"),
        col("rank_sum").alias("sum_a"),
        try_divide(
            F.sum("rank_squares").over(full_window), F.sum("n").over(full_window) - 1
        ).alias("variance"),
        (k * (k - 1) / 2).alias("tests"),
        collect_list(group_b)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("later"),
    ).select("*", inline("later"))
    mean_rank_diff = F.abs(col("sum_a") / col("n_a") - col("sum_b") / col("n_b"))
    p_adjusted = two_sided_normal_tail("z") * col("tests")
    return (
        pairs.withColumn(
            "z",
            try_divide(mean_rank_diff, _standard_error(col("variance"), "n_a", "n_b")),
        )
        .withColumn(
            "p_adjusted", when(p_adjusted > 1, 1.0).otherwise(zero_below(p_adjusted))
        )
        .withColumn("significant", col("p_adjusted") < alpha)
        .select(
            f"{group_col}_a",
            f"{group_col}_b",
            "n_a",
            "n_b",
            "z",
            "p_adjusted",
            "significant",
        )
    )


def _standard_error(variance: Column, size_a: str, size_b: str) -> Column:
    """Return the standard error of the difference between two sample means with a common variance."""
    return sqrt(variance * (try_divide(lit(1), size_a) + try_divide(lit(1), size_b)))
