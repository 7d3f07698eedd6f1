"""Tail probabilities, the logistic function and split gain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, java_method, lit, try_divide, when

from riskloom.functions import as_column

# Smaller probabilities are reported as 0 because doubles lose precision near underflow.
MIN_PROBABILITY = 1e-300
EXACT_INTEGER = "decimal(38,0)"

# Commons Math ships with every Spark distribution.
_GAMMA_FUNCTIONS = "org.apache.commons.math3.special.Gamma"


def zero_below(value: Column, threshold: float = MIN_PROBABILITY) -> Column:
    """Replace values below ``threshold`` with 0."""
    return when(value < threshold, 0.0).otherwise(value)


def chi_square_tail(statistic: Column | str, dof: Column | str) -> Column:
    """Return the upper-tail probability (survival function) of the chi-square distribution.

    It is computed directly because ``1 - cdf``, which MLlib's hypothesis tests use, rounds to 0 below 1e-16.
    """
    shape = as_column(dof) / 2.0
    bound = as_column(statistic) / 2.0
    p_value = java_method(lit(_GAMMA_FUNCTIONS), lit("regularizedGammaQ"), shape, bound)
    return when((shape > 0) & (bound >= 0), p_value.cast("double"))


def two_sided_normal_tail(z: Column | str) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    z = as_column(z)
    return chi_square_tail(z * z, lit(1))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def split_gain(
    left_count: Column, left_sum: Column, total_count: Column, total_sum: Column
) -> Column:
    """Return the reduction in squared error of an integer target when each side of a split uses its own mean.

    The difference in means uses exact arithmetic, so equal means have a gain of exactly 0 and mirrored splits
    tie exactly. Ties are then resolved by the caller's tie-breaking rule rather than by rounding error.
    """
    imbalance = (
        left_sum.cast(EXACT_INTEGER) * total_count
        - total_sum.cast(EXACT_INTEGER) * left_count
    )
    count_product = left_count.cast("double") * (total_count - left_count)
    return try_divide(F.pow(imbalance.cast("double"), 2), count_product * total_count)
