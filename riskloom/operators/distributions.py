"""Histograms, kernel density estimates and the population stability index."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from riskloom.functions.binning import EqualWidthBins
from riskloom.functions.ratios import total
from riskloom.functions.statistics import zero_below
from riskloom.operators.counting import roll_up
from riskloom.operators.frames import complete_combinations
from riskloom.operators.joins import join_group_stats
from riskloom.operators.quantiles import DistributionStats, compute_moments

MIN_DENSITY = 1e-30
# Beyond this many bandwidths, a value's contribution to any density above MIN_DENSITY is negligible.
MAX_KERNEL_RADIUS = 15.0


def histogram_bins(
    min_value: float | None, max_value: float | None, n_bins: int
) -> EqualWidthBins:
    """Return left-closed bins over the value range. A single value gets a range of width 1 centred on it."""
    if min_value == max_value:
        midpoint = min_value or 0
        return EqualWidthBins(midpoint - 0.5, midpoint + 0.5, n_bins)
    return EqualWidthBins(min_value, max_value, n_bins)


def automatic_bin_count(stats: DistributionStats) -> int:
    """Return the larger of the bin counts given by the Sturges and Freedman-Diaconis rules."""
    if stats.lowest == stats.highest:
        return 1
    sturges = (stats.n - 1).bit_length() + 1
    if stats.q1 == stats.q3:
        return sturges
    # The count is the cube root of this fraction, rounded up. Compare cubes so float error can't inflate an exact root.
    cubed = (
        Fraction(stats.highest - stats.lowest) / Fraction(2 * (stats.q3 - stats.q1))
    ) ** 3 * stats.n
    rounded_root = round(float(cubed) ** (1 / 3))
    return max(sturges, rounded_root if rounded_root**3 >= cubed else rounded_root + 1)


def automatic_bins(stats: DistributionStats) -> EqualWidthBins:
    """Return histogram bins, choosing the bin count from the size and spread of the data."""
    return histogram_bins(stats.lowest, stats.highest, automatic_bin_count(stats))


def histogram(counts: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Return the edges and counts of ``n_bins`` equal-width bins, including empty bins.

    The result is empty if there are no non-null values.
    """
    bins = histogram_bins(
        *counts.agg(F.min(value_col), F.max(value_col)).first(), n_bins
    )
    bin_no = bins.number(value_col).cast("int").alias("bin_no")
    bin_counts = (
        counts.dropna(subset=value_col).groupBy(bin_no).agg(total("n").alias("n"))
    )
    return (
        complete_combinations(bin_counts, {"bin_no": range(1, bins.count + 1)})
        .withColumns(
            {**bins.edges("bin_no"), "_all": F.sum("n").over(Window.partitionBy())}
        )
        .filter(col("_all") > 0)
        .select(lit(n_bins).alias("n_bins"), "bin_no", "lo", "hi", "n")
    )


def kernel_density(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    n_points: int = 200,
    margin: float = 3.0,
    tolerance: float | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group: ``density`` at ``x`` for each ``point_no``.

    The bandwidth follows Scott's rule, and the grid extends ``margin`` bandwidths beyond the minimum and maximum
    values. Groups with a single distinct value are omitted. Each distinct value is paired only with the grid
    points within its kernel radius. Setting ``tolerance`` shrinks that radius, allowing an error of up to that
    fraction of the peak density.
    """
    counts = roll_up(counts.dropna(subset=value_col), *by, value_col)
    bandwidth = col("std") * F.pow("n", -0.2)
    start = col("lowest") - bandwidth * margin
    stop = col("highest") + bandwidth * margin
    # The peak is at least the minimum value's contribution to the first grid point, ``margin`` bandwidths away.
    radius = (
        sqrt(log(col("n") / tolerance) * 2 + margin**2)
        if tolerance
        else lit(MAX_KERNEL_RADIUS)
    )
    grids = (
        compute_moments(counts, value_col, by)
        .filter(col("lowest") < col("highest"))
        .select(
            *by,
            col("lowest").alias("_lowest"),
            bandwidth.alias("_width"),
            start.alias("_start"),
            ((stop - start) / (n_points - 1)).alias("_step"),
            (radius * bandwidth).alias("_reach"),
            (col("n") * bandwidth * math.sqrt(2 * math.pi)).alias("_mass"),
        )
    )

    offset = col(value_col) - col("_start")
    first_index = greatest(ceil((offset - col("_reach")) / col("_step")), lit(0))
    last_index = least(
        floor((offset + col("_reach")) / col("_step")), lit(n_points - 1)
    )
    # Pair the minimum value with every grid point, so that points outside every kernel's radius still appear.
    grid_indices = when(
        col(value_col) == col("_lowest"), sequence(lit(0), lit(n_points - 1))
    ).when(first_index <= last_index, sequence(first_index, last_index))
    x = col("_start") + col("_index") * col("_step")
    contribution = (
        exp(F.pow((x - col(value_col)) / col("_width"), 2) * -0.5)
        * col("n")
        / col("_mass")
    )
    return (
        join_group_stats(counts, grids, by)
        .dropna(subset="_width")
        .withColumn("_index", explode(grid_indices))
        .groupBy(*by, (col("_index") + 1).cast("int").alias("point_no"))
        .agg(
            F.max(x).alias("x"),
            zero_below(F.sum(contribution), MIN_DENSITY).alias("density"),
        )
    )


def stability_index(baseline: Mapping[str, int]) -> Column:
    """Compute the population stability index (PSI) of a ``crosstab`` row against ``baseline`` counts.

    ``baseline`` is keyed by the crosstab's count columns. Adding 0.5 to every count keeps empty levels finite.
    """
    baseline_total = sum(baseline.values()) + len(baseline) / 2
    row_total = reduce(add, map(col, baseline)) + len(baseline) / 2
    shares = [
        ((col(name) + 0.5) / row_total, (count + 0.5) / baseline_total)
        for name, count in baseline.items()
    ]
    return reduce(
        add,
        [(actual - expected) * log(actual / expected) for actual, expected in shares],
    )
