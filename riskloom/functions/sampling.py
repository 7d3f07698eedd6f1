"""Deterministic, hash-based holdout and k-fold splits."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, left, lit, md5

from riskloom.functions import as_column


def is_held_out(key: Column | str, fraction: float = 0.3, seed: int = 42) -> Column:
    """Check whether a row belongs to the holdout set, which covers about ``fraction`` of the table.

    The assignment depends only on a hash of the seed and the key. Unlike a random split, it is stable across
    repartitioning, task retries, and inserts or deletes of other rows.
    """
    if not 0 <= fraction < 1:
        raise ValueError(f"The held-out share must be from 0 up to 1, not {fraction}")
    # Hex digits have the same lexicographic and numeric order, so there is no need to parse the first eight.
    return _digest(key, seed) < f"{math.ceil(fraction * 2**32):08x}"


def fold_number(key: Column | str, num_folds: int = 5, seed: int = 42) -> Column:
    """Assign a row to one of ``num_folds`` roughly equal, 0-based folds. Deterministic, like ``is_held_out``."""
    return (
        conv(left(_digest(key, seed), lit(8)), 16, 10).cast("bigint") % num_folds
    ).cast("int")


def _digest(key: Column | str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
