"""Backtest the imputation rules against known values to measure their accuracy."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.ratios import total, weighted_mean
from riskloom.functions.sampling import is_held_out
from riskloom.operators.counting import materialize_counts
from riskloom.operators.imputation import PROPOSED, Fill, required_columns
from riskloom.operators.joins import lookup_join
from riskloom.plans.cleaning import recipes
from riskloom.runtime import run_concurrently
from riskloom.schemas import get_string_columns
from riskloom.sources.tables import TableSourceLike, read_table

IMPUTATION_RULES = {
    "age_median": recipes.MEDIAN_AGE,
    "age_mean": recipes.MEAN_AGE,
    "marital_mode": recipes.MARITAL_MODE,
    "education_mode": recipes.EDUCATION_MODE,
    "housing_mode": recipes.HOUSING_MODE,
    "in_default_mode": recipes.IN_DEFAULT_MODE,
}


def fill_rule_backtest(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Fit each imputation rule on 70% of the raw data and score it on the non-null values of the other 30%.

    Also reports the mean absolute error for age. Rows with a null id are always in the training set.
    """
    held_out = is_held_out("id").eqNullSafe(True).alias("held_out")
    counts = materialize_counts(
        read_table(spark, tables, "contacts_raw"),
        held_out,
        *required_columns(list(IMPUTATION_RULES.values())),
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [
                partial(_evaluate_rule, counts, *rule)
                for rule in IMPUTATION_RULES.items()
            ],
        ),
    )


def _evaluate_rule(counts: DataFrame, name: str, fill: Fill) -> DataFrame:
    holdout_counts = fill.keyed(counts.filter("held_out").dropna(subset=fill.target))
    actual = col(fill.target)
    predicted = col(PROPOSED)
    abs_error = (
        lit(None)
        if fill.target in get_string_columns(counts.schema)
        else F.abs(predicted.cast("double") - actual)
    )
    return lookup_join(
        holdout_counts, fill.learn(counts.filter("NOT held_out")), fill.keys
    ).agg(
        lit(name).alias("rule"),
        total("n").alias("n_known"),
        total("n", predicted.isNotNull()).alias("n_proposed"),
        total("n", predicted == actual).alias("n_right"),
        weighted_mean(abs_error).alias("mean_error"),
    )
