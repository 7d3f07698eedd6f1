"""A random forest that estimates the probability of a rare outcome.

Spark bins each feature by quantile and counts all rows on the resulting fixed-size grid. Trees use a Poisson
bootstrap: each row is drawn Poisson(1) times, so a cell with n rows gets a Poisson(n) count. Sampling those counts is
equivalent to resampling every row independently, at a cost that doesn't depend on the row count.
MLlib can only resample whole rows of a frequency table, which makes high-count cells noisy and inflates probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from riskloom.functions.binning import constant_array, search_sorted_cuts
from riskloom.operators.counting import roll_up
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import add_running_counts

# Deeper trees overfit: they isolate individual balance values in leaves and perform worse on held-out rows.
DEFAULT_DEPTH = 6
# Maximum bins per feature and cells in the grid. The bin count is reduced to stay within the cell limit.
_BINS, _GRID_CELLS = 256, 2**16

GridRegion = tuple[slice, ...]


@dataclass(frozen=True, eq=False)
class RandomForest:
    """A trained forest, stored as each feature's bin edges (``cuts``) and the mean tree prediction per grid cell."""

    cuts: dict[str, list[float]]
    grid: np.ndarray

    def probability(self) -> Column:
        """Return the predicted probability. Features must be non-null."""
        return constant_array(self.grid.ravel().tolist(), "double")[_cell(self.cuts)]

    def probabilities(self, df: DataFrame) -> Lookup:
        """Build a ``probability`` lookup for each distinct feature combination in raw rows or a frequency table."""
        inputs = df.select(*self.cuts).dropna().distinct()
        return Lookup(
            inputs.withColumn("probability", self.probability()), list(self.cuts)
        )


def fit_forest(
    counts: DataFrame,
    label: str,
    features: Sequence[str],
    max_depth: int = DEFAULT_DEPTH,
    num_trees: int = 100,
    seed: int = 42,
) -> RandomForest:
    """Train a forest using Gini impurity on a frequency table with a 0/1 ``label`` and a few numeric ``features``.

    Training is deterministic for a given input and seed. With no training rows, every probability is 0.
    """
    non_null = counts.dropna(subset=[label, *features])
    num_bins = min(_BINS, math.floor(_GRID_CELLS ** (1 / len(features))))
    cuts = {name: _quantile_cuts(non_null, name, num_bins) for name in features}
    shape = tuple(len(edges) + 1 for edges in cuts.values())
    cell_counts = np.zeros((2, math.prod(shape)))
    for outcome, cell, n in roll_up(
        non_null.withColumn("_cell", _cell(cuts)), label, "_cell"
    ).collect():
        cell_counts[outcome, cell] = n

    rng = np.random.default_rng(seed)
    prediction_sum = np.zeros(shape)
    for _ in range(num_trees):
        negatives, positives = rng.poisson(cell_counts).astype(float).reshape(2, *shape)
        prediction_sum += _grow_tree(negatives + positives, positives, max_depth, rng)
    return RandomForest(cuts, prediction_sum / num_trees)


def _quantile_cuts(counts: DataFrame, feature: str, num_bins: int) -> list[float]:
    """Return edges for up to ``num_bins`` roughly equal-frequency bins, placed midway between adjacent values."""
    ranked = add_running_counts(roll_up(counts, feature), feature, {"_rows": "n"})
    bin_index = floor((col("_rows") - col("n") / 2) * num_bins / col("_rows_total"))
    bin_ranges = sorted(
        ranked.groupBy(bin_index).agg(F.min(feature), F.max(feature)).collect()
    )
    return [
        (left_max + right_min) / 2
        for (_, _, left_max), (_, right_min, _) in pairwise(bin_ranges)
    ]


def _cell(cuts: dict[str, list[float]]) -> Column:
    cell_index = lit(0)
    for feature, edges in cuts.items():
        cell_index = cell_index * (len(edges) + 1) + search_sorted_cuts(
            feature, edges, "double"
        )
    return cell_index


def _grow_tree(
    totals: np.ndarray, positives: np.ndarray, max_depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit one tree and return, for each grid cell, the positive rate of its leaf."""
    predictions = np.zeros(totals.shape)
    stack = [(tuple(slice(0, size) for size in totals.shape), 0)]
    while stack:
        region, depth = stack.pop()
        children = (
            _find_best_split(totals, positives, region, rng)
            if depth < max_depth
            else []
        )
        stack += [(child, depth + 1) for child in children]
        if not children:
            predictions[region] = positives[region].sum() / max(totals[region].sum(), 1)
    return predictions


def _find_best_split(
    totals: np.ndarray,
    positives: np.ndarray,
    region: GridRegion,
    rng: np.random.Generator,
) -> list[GridRegion]:
    """Return the child regions of the best Gini split over sqrt(n) of n features, sampled at random; [] if no gain."""
    best_gain, children = 0.0, []
    for axis in rng.permutation(totals.ndim)[: math.isqrt(totals.ndim)]:
        other_axes = tuple(other for other in range(totals.ndim) if other != axis)
        left_n, left_pos = (
            counts[region].sum(axis=other_axes).cumsum()
            for counts in (totals, positives)
        )
        gains = (left_pos * left_n[-1] - left_pos[-1] * left_n) ** 2 / np.maximum(
            left_n * (left_n[-1] - left_n), 1
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            split_index = region[axis].start + int(gains.argmax()) + 1
            child_slices = slice(region[axis].start, split_index), slice(
                split_index, region[axis].stop
            )
            children = [
                (*region[:axis], child_slice, *region[axis + 1 :])
                for child_slice in child_slices
            ]
    return children
