"""Random forest reports on how well balance predicts default and where the risk changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.forest import DEFAULT_DEPTH
from riskloom.plans.modelling.analysis import BalanceModels
from riskloom.plans.overview.reports import describe_by_default
from riskloom.runtime import run_concurrently
from riskloom.sources.outputs import OutputBuilders, OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def get_forest_report_builders(models: BalanceModels) -> OutputBuilders:
    """Return the output builders for ``model_risk_report``."""
    return {
        "model_risk_report": models.forest_gains,
        "threshold_risk_report": models.balances.threshold_rates,
        "forest_classification": models.forest_classification,
        "forest_probability_by_balance": lambda: models.forest_analysis.by_balance(),
        "forest_probability_by_bin": lambda: models.forest_analysis.by_bin(),
        "forest_change_point": lambda: models.forest_break,
        "forest_bin_rank_test": lambda: models.forest_analysis.bin_rank_test(),
        "forest_differing_bin_pairs": lambda: models.forest_analysis.differing_bin_pairs(),
    }


def get_threshold_report_builders(models: BalanceModels) -> OutputBuilders:
    """Return the output builders for ``threshold_discovery_report``."""
    balances = models.balances
    trimmed_models = models.without_outliers()
    return {
        "threshold_discovery_report": trimmed_models.forest_scores_around_break,
        "trimmed_forest_change_point": lambda: trimmed_models.forest_break,
        "trimmed_forest_classification": trimmed_models.forest_classification,
        "balance_statistics": lambda: describe_by_default(balances.counts, ["balance"]),
        "band_summary": balances.band_summary,
        "tree_thresholds": models.tree,
        "threshold_risk_report": balances.threshold_rates,
    }


def model_risk_report(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
    trim_outliers: bool = False,
) -> DataFrame:
    """Train a random forest on balance and return the test set ranked by probability, with cumulative gains.

    Also publishes observed default rates per bin and, from the same scores, precision and recall, mean probabilities
    per balance and bin, their change point, and rank tests across bins. With ``trim_outliers``, customers outside
    the balance outlier fences are excluded from both training and scoring.
    """
    models = BalanceModels(read_table(spark, tables, "contacts"), depth)
    builders = get_forest_report_builders(
        models.without_outliers() if trim_outliers else models
    )
    return OutputStore(spark, output).publish(builders).read("model_risk_report")


def trimmed_forest_evaluation(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Test whether predicted risk still differs by balance after removing outliers.

    Returns the probability and rank of each 100-euro bin, with the test result. Also publishes, from the same scores,
    precision and recall, cumulative gains, the mean probability per balance, and significantly different bin pairs.
    """
    models = BalanceModels(
        read_table(spark, tables, "contacts"), depth
    ).without_outliers()
    builders = {
        "trimmed_forest_evaluation": models.forest_bins,
        "trimmed_forest_classification": models.forest_classification,
        "trimmed_forest_gains": models.forest_gains,
        "trimmed_forest_probability_by_balance": lambda: models.forest_analysis.by_balance(),
        "trimmed_forest_differing_bin_pairs": lambda: models.forest_analysis.differing_bin_pairs(),
    }
    return (
        OutputStore(spark, output).publish(builders).read("trimmed_forest_evaluation")
    )


def threshold_discovery_report(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train a random forest without balance outliers and flag test-set customers past the strongest change point.

    Also publishes the balance and probability at the change point, precision and recall, balance statistics, the
    six-band summary, default rates per bin, and the split thresholds of a shallow decision tree for comparison.
    """
    builders = get_threshold_report_builders(
        BalanceModels(read_table(spark, tables, "contacts"), depth)
    )
    return (
        OutputStore(spark, output).publish(builders).read("threshold_discovery_report")
    )


def forest_outlier_comparison(
    spark: SparkSession, tables: TableSourceLike, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Compare the random forest's test-set precision, recall and F1 with and without balance outliers."""
    models = BalanceModels(read_table(spark, tables, "contacts"), depth)
    variants = [models, models.without_outliers()]
    full_metrics, trimmed_metrics = run_concurrently(
        spark, [variant.forest_classification for variant in variants]
    )
    return full_metrics.select(lit("with_outliers").alias("variant"), "*").unionByName(
        trimmed_metrics.select(lit("without_outliers").alias("variant"), "*")
    )
