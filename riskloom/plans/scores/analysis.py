"""Analysis of default probabilities by balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from riskloom.operators import significance
from riskloom.operators.change_points import Signal
from riskloom.operators.counting import count_rows
from riskloom.operators.frames import complete_combinations
from riskloom.plans.terms import RISK_BINS
from riskloom.runtime import computed_once, materialize

GRID_WIDTH_EUROS = 100
GRID_PROBABILITY_CELLS = 20
# Input columns for change point detection, keyed by the signal name used in reports.
SIGNALS = {
    "probability": ["probability"],
    "probability_balance": ["probability", "balance"],
}


def probability_cell() -> Column:
    """Return the zero-based index of the probability's equal-width bin over [0, 1]. The last bin includes 1."""
    bin_index = least(
        floor(col("probability") * GRID_PROBABILITY_CELLS),
        lit(GRID_PROBABILITY_CELLS - 1),
    )
    return bin_index.cast("int").alias("probability_cell")


class ScoreAnalysis:
    """Reports on rows with ``id``, ``balance`` and a valid ``probability``. Rows with a null balance are ignored.

    ``signals`` selects the entries of ``SIGNALS`` to use for change point detection.
    """

    def __init__(self, scores: DataFrame, signals: Sequence[str] = ("probability",)):
        self._signals = {name: SIGNALS[name] for name in signals}
        self._scores = scores.filter(col("balance").isNotNull()).select(
            "id", "balance", "probability"
        )

    def by_balance(self) -> DataFrame:
        """Compute the row count and mean probability for each distinct balance."""
        return _compute_mean_probabilities(self._scores, "balance")

    def by_bin(self) -> DataFrame:
        """Compute the row count and mean probability for each bin in ``RISK_BINS``, using 0 for empty bins."""
        means = _compute_mean_probabilities(self._binned(), "hi")
        bins = complete_combinations(
            means, {"hi": RISK_BINS.upper_edges}, {"mean_probability": 0.0}
        )
        return bins.select((col("hi") - RISK_BINS.width).alias("lo"), "*")

    def scatter_grid(self) -> DataFrame:
        """Compute a 2D histogram of balance and probability."""
        balance_lower_edge = floor(col("balance") / GRID_WIDTH_EUROS) * GRID_WIDTH_EUROS
        return count_rows(
            self._scores, balance_lower_edge.alias("balance_lo"), probability_cell()
        )

    def mean_bin_ranks(self) -> DataFrame:
        """Compute each non-empty bin's ``mean_rank``, using 1-based probability ranks across all binned rows."""
        overall_mean_rank = (F.sum("n").over(Window.partitionBy()) + 1) / 2
        return self._bin_ranks.select(
            "hi", (overall_mean_rank + col("rank_sum") / col("n")).alias("mean_rank")
        )

    def bin_rank_test(self) -> DataFrame:
        """Run the Kruskal-Wallis test on the probabilities across bins."""
        return significance.kruskal_wallis(self._bin_ranks).withColumnRenamed(
            "n_groups", "n_bins"
        )

    def bin_pair_tests(self) -> DataFrame:
        """Run Dunn's test for each pair of non-empty bins."""
        return significance.dunn_test(self._bin_ranks, "hi")

    def differing_bin_pairs(self) -> DataFrame:
        """Return the pairs from ``bin_pair_tests`` that differ significantly."""
        return self.bin_pair_tests().filter("significant").drop("significant")

    def change_points(self) -> DataFrame:
        """Return the strongest change point in each signal, with the first row after it."""
        return self.signal.best_breaks(self._signals)

    def risk_ranges(self, breaks: int) -> DataFrame:
        """Split at ``breaks`` change points and return each segment's row count, balance range and mean probability."""
        balance_bounds = [
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        ]
        segmented_scores = self.signal.segmented(SIGNALS["probability"], breaks)
        return segmented_scores.groupBy("segment_no").agg(
            count("*").alias("n"),
            *balance_bounds,
            avg("probability").alias("mean_probability"),
        )

    @computed_once
    def signal(self) -> Signal:
        """The scores ordered by balance, with id as the tiebreaker."""
        columns = sorted(
            {
                column
                for signal_columns in self._signals.values()
                for column in signal_columns
            }
        )
        return Signal(self._scores, columns, order=["balance", "id"])

    @computed_once
    def _bin_ranks(self) -> DataFrame:
        return materialize(
            significance.compute_rank_sums(
                self._binned(), "probability", "hi", RISK_BINS.upper_edges
            )
        )

    def _binned(self) -> DataFrame:
        return self._scores.filter(RISK_BINS.covers("balance")).withColumn(
            "hi", RISK_BINS.upper_edge("balance")
        )


def _compute_mean_probabilities(scores: DataFrame, key: str) -> DataFrame:
    return scores.groupBy(key).agg(
        count("*").alias("n"), avg("probability").alias("mean_probability")
    )
