"""Evaluation of an external agency's default scores against balances and actual outcomes.

Only probabilities in [0, 1] are valid scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from riskloom.operators import evaluation
from riskloom.operators.counting import with_unit_counts
from riskloom.operators.joins import join_by_unique_key
from riskloom.operators.rates import compute_outcome_rates
from riskloom.plans.scores.analysis import SIGNALS, ScoreAnalysis, probability_cell
from riskloom.plans.terms import DEFAULT_OUTCOME
from riskloom.sources.tables import TableSourceLike, read_table


def attach_outcomes(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Left join every score to the customer's actual default status, which is null for unmatched ids."""
    outcomes = read_table(spark, tables, "contacts").select("id", "in_default")
    return join_by_unique_key(
        read_table(spark, tables, "risk_scores"), outcomes, "id", "left"
    )


def classification_report(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute precision, recall, F1 and accuracy, classifying probabilities above 0.5 as defaults."""
    prediction = evaluation.predicted_class("probability")
    return evaluation.classification_scores(
        with_unit_counts(_read_labelled_scores(spark, tables)), "in_default", prediction
    )


def score_threshold_sweep(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute precision, recall, F1 and false positives at every threshold.

    A fixed threshold of 0.5 misses most positives when the outcome is rare.
    """
    sweep = evaluation.threshold_sweep(
        with_unit_counts(_read_labelled_scores(spark, tables)),
        "in_default",
        "probability",
    )
    return sweep.withColumnRenamed("ones", "defaults")


def score_discrimination(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute discrimination metrics: AUC, Gini, the Kolmogorov-Smirnov statistic and the best-F1 threshold."""
    sweep = evaluation.threshold_sweep(
        with_unit_counts(_read_labelled_scores(spark, tables)),
        "in_default",
        "probability",
    )
    return evaluation.discrimination_metrics(sweep)


def score_calibration(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compare predicted and observed default rates in probability bins of 5 percentage points."""
    predicted_pct = (avg("probability") * 100).alias("predicted_pct")
    bin_rates = compute_outcome_rates(
        with_unit_counts(_read_labelled_scores(spark, tables)),
        DEFAULT_OUTCOME,
        [probability_cell()],
        predicted_pct,
    )
    return bin_rates.withColumn("gap", col("default_pct") - col("predicted_pct"))


def cumulative_gains(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute the cumulative share of defaults captured and the lift at each row, in descending score order."""
    gains = evaluation.gains_by_row(
        _read_labelled_scores(spark, tables), "in_default", "probability", "id"
    )
    return gains.drop("in_default")


def approx_gains_curve(
    spark: SparkSession, tables: TableSourceLike, rank_error: float = 0.001
) -> DataFrame:
    """Compute the gains curve at 100 approximate score percentiles, avoiding the sort in ``cumulative_gains``."""
    return evaluation.gains_by_percentile(
        _read_labelled_scores(spark, tables), "in_default", "probability", rank_error
    )


def riskiest_contacts(
    spark: SparkSession, tables: TableSourceLike, count: int = 100
) -> DataFrame:
    """Return the highest-scoring customers found in the contacts table, with details for case review."""
    detail_columns = ("age", "job", "balance", "housing", "loan", "in_default")
    scores = _read_valid_scores(spark, tables).select("id", "probability")
    details = read_table(spark, tables, "contacts").select("id", *detail_columns)
    top_scores = evaluation.top_scores_with_details(
        scores, details, "id", "probability", count
    )
    return top_scores.select("place", "id", "probability", *detail_columns)


def probability_by_balance(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute the mean score for each distinct balance."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).by_balance()


def probability_by_bin(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute the mean score per 100-euro bin around zero. Empty bins report 0, so check the row count too."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).by_bin()


def score_scatter_grid(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute a 2D histogram with bins of 100 euros by 5 percentage points, in place of a per-row scatter plot."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).scatter_grid()


def kruskal_wallis_bins(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Run the Kruskal-Wallis test for score differences across the 100-euro bins around zero."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).bin_rank_test()


def dunn_bin_pairs(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Run Dunn's test on the scores of each pair of 100-euro bins, correcting for multiple comparisons."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).bin_pair_tests()


def significant_bin_pairs(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the bin pairs whose scores differ at the 5% significance level, showing where risk changes."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).differing_bin_pairs()


def score_change_point(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Find the balance at the strongest change point, using probability alone and jointly with balance."""
    return ScoreAnalysis(
        _read_valid_scores(spark, tables), list(SIGNALS)
    ).change_points()


def score_change_segments(
    spark: SparkSession, tables: TableSourceLike, breaks: int = 3
) -> DataFrame:
    """Split the balance range into risk segments at the strongest change points in the scores."""
    return ScoreAnalysis(_read_valid_scores(spark, tables)).risk_ranges(breaks)


def _read_valid_scores(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    return read_table(spark, tables, "risk_scores").filter(
        col("probability").between(0, 1)
    )


def _read_labelled_scores(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Join valid scores to customer outcomes, dropping unmatched ids."""
    outcomes = read_table(spark, tables, "contacts").select("id", "in_default")
    return join_by_unique_key(
        _read_valid_scores(spark, tables).select("id", "probability"), outcomes, "id"
    )
