"""Train/test split, logistic regression and decision tree threshold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sampling import is_held_out
from riskloom.models.logit import fit_logit
from riskloom.operators.counting import materialize_counts
from riskloom.plans.modelling.analysis import BalanceModels
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def train_test_split(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Flag the customers in the 30% test set. The split is deterministic and depends only on the id."""
    return read_table(spark, tables, "contacts").select(
        "id", is_held_out("id").alias("held_out")
    )


def logit_fit(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression of default on balance.

    Returns the coefficients (log odds per euro for balance) with standard errors, z-tests and confidence intervals.
    The published summary also includes the convergence status and iteration count.
    """
    models = BalanceModels(read_table(spark, tables, "contacts"))
    estimate_columns = ("coefficient", "std_error", "z", "p_value", "ci_low", "ci_high")
    summary = OutputStore(spark, output).stage("logit_fit", models.logit_summary)
    return summary.select(
        "term", *estimate_columns, "n_train", "log_likelihood", "pseudo_r2"
    )


def logit_score(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Predict the default probability of each test-set customer with the ``logit_fit`` model."""
    return BalanceModels(read_table(spark, tables, "contacts")).logit_scores()


def logit_with_products(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression of default on balance, mortgage and personal loan, using all customers.

    The published summary also includes the convergence status and iteration count.
    """
    features = ("balance", "housing", "loan")
    model = fit_logit(
        materialize_counts(
            read_table(spark, tables, "contacts"), "in_default", *features
        ),
        "in_default",
        features,
    )
    summary = OutputStore(spark, output).stage(
        "logit_with_products", lambda: model.summary(spark)
    )
    return summary.select("term", "coefficient", "std_error", "odds_ratio", "n")


def tree_thresholds(
    spark: SparkSession, tables: TableSourceLike, max_depth: int = 3
) -> DataFrame:
    """Return the decision tree's balance thresholds that best separate defaulters in the training set."""
    return BalanceModels(read_table(spark, tables, "contacts")).tree(max_depth)
