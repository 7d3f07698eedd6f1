"""A single-feature decision tree for finding split thresholds.

MLlib's trees evaluate only a sample of thresholds and merge leaves with the same majority class, which leaves a
single node when the outcome is rare. This implementation evaluates every midpoint from one table of cumulative counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from riskloom.functions.statistics import split_gain
from riskloom.operators.frames import literal_rows
from riskloom.operators.ordering import add_running_counts
from riskloom.operators.rates import Outcome, compute_outcome_rates
from riskloom.runtime import materialize


@dataclass
class _Node:
    """A range of sorted rows, bounded by the cumulative (rows, positives) counts before its start and at its end."""

    number: int
    start: tuple[int, int]
    end: tuple[int, int]
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.number.bit_length() - 1

    @property
    def n(self) -> int:
        return self.end[0] - self.start[0]

    @property
    def ones(self) -> int:
        return self.end[1] - self.start[1]

    @property
    def gini(self) -> float:
        return 2 * self.ones * (self.n - self.ones) / self.n**2

    def best_split(self) -> Column:
        """Return an aggregate expression for the position of the best split.

        Ties go to the lowest position. The result is null if the node has only one distinct value.
        """
        n_left = col("_rows") - self.start[0]
        n_left_positive = col("_ones") - self.start[1]
        # For a binary outcome, minimising weighted Gini impurity maximises the reduction in squared error.
        gain = split_gain(n_left, n_left_positive, lit(self.n), lit(self.ones))
        return F.min(
            when(
                n_left.between(1, self.n - 1),
                struct((-gain).alias("loss"), "_rows", "_ones"),
            )
        )


def grow_tree(
    counts: DataFrame, outcome: Outcome, feature: str, max_depth: int = 3
) -> DataFrame:
    """Fit a tree and return each node's size, outcome count, Gini impurity and ``threshold`` (null for a leaf).

    The root is node 1. Values below the threshold of node i go to node 2i and the others to node 2i + 1.
    """
    rates_df = compute_outcome_rates(counts.dropna(subset=feature), outcome, [feature])
    cumulative_df = materialize(
        add_running_counts(rates_df, feature, {"_rows": "n", "_ones": outcome.count})
    )
    totals = cumulative_df.select("_rows_total", "_ones_total").first()
    frontier = [_Node(1, (0, 0), tuple(totals))] if totals else []
    nodes, splits = list(frontier), []
    for _ in range(max_depth):
        impure_nodes = [node for node in frontier if node.gini > 0]
        if not impure_nodes:
            break
        frontier = []
        for node, best in zip(
            impure_nodes,
            cumulative_df.agg(*map(_Node.best_split, impure_nodes)).first(),
            strict=True,
        ):
            if best is not None:
                boundary = best["_rows"], best["_ones"]
                frontier += [
                    _Node(2 * node.number, node.start, boundary),
                    _Node(2 * node.number + 1, boundary, node.end),
                ]
                splits.append((node, best["_rows"]))
        nodes += frontier

    if splits:
        midpoints = cumulative_df.agg(
            *[_midpoint(feature, rows_below) for _, rows_below in splits]
        ).first()
        for (node, _), midpoint in zip(splits, midpoints, strict=True):
            node.threshold = midpoint
    return literal_rows(
        counts.sparkSession,
        [
            (node.number, node.depth, node.n, node.ones, node.gini, node.threshold)
            for node in nodes
        ],
        f"node_no int, depth int, n bigint, {outcome.count} bigint, gini double, threshold double",
    )


def predict_leaf_probability(tree: DataFrame, outcome: Outcome, feature: str) -> Column:
    """Return the outcome rate of each row's leaf in a ``grow_tree`` result, or null if the tree is empty."""
    nodes = {row.node_no: row for row in tree.collect()}

    def predict_subtree(node_no: int) -> Column:
        node = nodes[node_no]
        if node.threshold is None:
            return lit(node[outcome.count] / node.n)
        return when(
            col(feature) < node.threshold, predict_subtree(2 * node_no)
        ).otherwise(predict_subtree(2 * node_no + 1))

    return predict_subtree(1) if nodes else lit(None).cast("double")


def _midpoint(feature: str, rows_below: int) -> Column:
    """Return an aggregate expression for the midpoint between the values on either side of a split."""
    value = col(feature).cast("double")
    is_below = col("_rows") <= rows_below
    return (F.max(when(is_below, value)) + F.min(when(~is_below, value))) / 2
