"""Models that predict default from balance, all using the same 70/30 train/holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.functions.sampling import is_held_out
from riskloom.models.forest import DEFAULT_DEPTH, fit_forest
from riskloom.models.logit import LogitModel, fit_logit
from riskloom.models.tree import grow_tree
from riskloom.operators.evaluation import (
    classification_scores,
    gains_by_row,
    predicted_class,
)
from riskloom.operators.joins import Lookup, join_group_stats
from riskloom.operators.rates import compute_bin_rates
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.scores.analysis import ScoreAnalysis
from riskloom.plans.terms import DEFAULT_OUTCOME, RISK_BINS
from riskloom.runtime import computed_once, materialize, store


class BalanceModels:
    """Logistic regression, decision tree and random forest models, each trained on demand.

    The regression and forest are cached. All three train on ``balances.counts``, so they share one scan with the
    balance reports.
    """

    def __init__(
        self,
        contacts: DataFrame,
        forest_depth: int = DEFAULT_DEPTH,
        trimmed_by: BalanceAnalysis | None = None,
    ):
        self._contacts = contacts
        self._forest_depth = forest_depth
        self._is_trimmed = trimmed_by is not None
        self.balances = trimmed_by or BalanceAnalysis(
            contacts, is_held_out("id").alias("held_out")
        )

    def without_outliers(self) -> BalanceModels:
        """Return the same models with balance outliers excluded from both training and scoring."""
        return BalanceModels(
            self._contacts, self._forest_depth, trimmed_by=self.balances
        )

    def logit_summary(self) -> DataFrame:
        """Return the logistic regression's coefficients, significance tests and convergence status."""
        return self._logit.summary(self._contacts.sparkSession).withColumnRenamed(
            "n", "n_train"
        )

    def logit_scores(self) -> DataFrame:
        """Return the holdout customers with the logistic regression's predicted ``probability``."""
        return self._held_out_rows.withColumn("probability", self._logit.probability())

    def tree(self, max_depth: int = 3) -> DataFrame:
        """Fit a decision tree and return its nodes with their balance split thresholds."""
        return grow_tree(self._training_counts, DEFAULT_OUTCOME, "balance", max_depth)

    @computed_once
    def forest_scores(self) -> DataFrame:
        """The holdout customers with the forest's predicted ``probability``, persisted for reuse across reports."""
        return store(self._forest_probabilities.join(self._held_out_rows))

    @computed_once
    def forest_analysis(self) -> ScoreAnalysis:
        """Analysis of the forest's predicted probabilities by balance."""
        return ScoreAnalysis(self.forest_scores)

    def forest_classification(self) -> DataFrame:
        """Return the forest's precision, recall, F1 and accuracy on the holdout set."""
        scored = self._forest_probabilities.join(self._held_out_counts)
        return classification_scores(
            scored, "in_default", predicted_class("probability")
        )

    def forest_gains(self) -> DataFrame:
        """Rank holdout customers by descending probability, with cumulative gain (share of defaults captured)."""
        return gains_by_row(
            self.forest_scores, "in_default", "probability", "id"
        ).select(
            *self.forest_scores.columns,
            predicted_class("probability").alias("predicted"),
            "place",
            "gain",
        )

    def forest_bins(self) -> DataFrame:
        """Return holdout defaults, mean probability and mean rank per ``RISK_BINS`` bin, with the rank test result."""
        analysis = self.forest_analysis
        bins = compute_bin_rates(
            self._held_out_counts, DEFAULT_OUTCOME, "balance", RISK_BINS
        ).select("hi", "n", "defaults")
        for bin_stats in (
            analysis.by_bin().select("hi", "mean_probability"),
            analysis.mean_bin_ranks(),
        ):
            bins = bins.join(broadcast(bin_stats), "hi", "left")
        return join_group_stats(
            bins, analysis.bin_rank_test().select("h", "p_value"), ()
        )

    @computed_once
    def forest_break(self) -> DataFrame:
        """The strongest change point in the holdout probabilities, ordered by ascending balance."""
        return materialize(self.forest_analysis.change_points())

    def forest_scores_around_break(self) -> DataFrame:
        """Rank holdout customers by ascending balance, flagging those after the ``forest_break`` change point."""
        is_after_break = col("place") > self.forest_break.select("rows_before").scalar()
        return self.forest_analysis.signal.rows.select(
            "id",
            "balance",
            "place",
            "probability",
            is_after_break.eqNullSafe(True).alias("after_break"),
        )

    def _modelled(self, df: DataFrame) -> DataFrame:
        if self._is_trimmed:
            return df.filter(self.balances.spread.within_fences("balance"))
        return df.filter(col("balance").isNotNull())

    @property
    def _held_out_rows(self) -> DataFrame:
        return (
            self._modelled(self._contacts)
            .filter(is_held_out("id"))
            .select("id", "balance", "in_default")
        )

    @property
    def _held_out_counts(self) -> DataFrame:
        return self._modelled(self.balances.counts).filter("held_out")

    @property
    def _training_counts(self) -> DataFrame:
        return self._modelled(self.balances.counts).filter("NOT held_out")

    @computed_once
    def _logit(self) -> LogitModel:
        return fit_logit(self._training_counts, "in_default", ["balance"])

    @computed_once
    def _forest_probabilities(self) -> Lookup:
        forest = fit_forest(
            self._training_counts, "in_default", ["balance"], self._forest_depth
        )
        return forest.probabilities(self._held_out_counts)
