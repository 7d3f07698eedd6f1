"""Cross-validation of the credit default models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev, when

from riskloom.functions.sampling import fold_number
from riskloom.models.forest import fit_forest
from riskloom.models.logit import fit_logit
from riskloom.models.tree import grow_tree, predict_leaf_probability
from riskloom.operators.counting import materialize_counts
from riskloom.operators.evaluation import probability_scores
from riskloom.operators.frames import complete_combinations
from riskloom.plans.terms import DEFAULT_OUTCOME
from riskloom.runtime import run_concurrently
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table

MODELS = ("logit", "tree", "forest")
_METRICS = ("mean_probability", "brier", "auc")


def default_model_cross_validation(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation for the logistic regression, decision tree and random forest.

    Returns each model's mean probability, Brier score and AUC per fold, using a single table scan. Also publishes
    the mean and standard deviation of each metric across folds.
    """
    contacts = read_table(spark, tables, "contacts").dropna(subset="balance")
    counts = materialize_counts(
        contacts, fold_number("id", folds).alias("fold"), "balance", "in_default"
    )

    def score_fold(model_name: str, fold: int) -> DataFrame:
        probability = _predict_probability(
            model_name, counts.filter(col("fold") != fold)
        )
        return counts.filter(col("fold") == fold).withColumns(
            {"model": lit(model_name), "probability": probability}
        )

    def compute_fold_metrics() -> DataFrame:
        levels = {"model": MODELS, "fold": range(folds)}
        scored_folds = run_concurrently(
            spark,
            [
                partial(score_fold, model_name, fold)
                for model_name in MODELS
                for fold in range(folds)
            ],
        )
        metrics = probability_scores(
            reduce(DataFrame.union, scored_folds),
            DEFAULT_OUTCOME,
            "probability",
            list(levels),
        )
        return complete_combinations(metrics, levels, {DEFAULT_OUTCOME.count: 0})

    outputs = OutputStore(spark, output)
    report = outputs.stage("default_model_cross_validation", compute_fold_metrics)
    agg_exprs = [
        agg(metric).alias(f"{metric}_{stat}")
        for metric in _METRICS
        for stat, agg in (("mean", avg), ("std", stddev))
    ]
    outputs.stage(
        "cross_validation_summary", lambda: report.groupBy("model").agg(*agg_exprs)
    )
    return report


def _predict_probability(model_name: str, train_counts: DataFrame) -> Column:
    """Fit the named model and return its predicted probability column, which is null if it cannot be fitted."""
    if model_name == "logit":
        return fit_logit(train_counts, "in_default", ["balance"]).probability()
    if model_name == "tree":
        return predict_leaf_probability(
            grow_tree(train_counts, DEFAULT_OUTCOME, "balance"),
            DEFAULT_OUTCOME,
            "balance",
        )
    return when(
        lit(not train_counts.isEmpty()),
        fit_forest(train_counts, "in_default", ["balance"]).probability(),
    )
