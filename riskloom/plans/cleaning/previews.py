"""Dry-run previews of the cleaning steps for a raw delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull

from riskloom.functions.ratios import total
from riskloom.operators.counting import (
    with_unit_counts,
    count_rows,
    group_mode,
    materialize_counts,
)
from riskloom.operators.duplicates import DuplicateRows
from riskloom.operators.imputation import PROPOSED, FillPlan, rounded_mean
from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import MEDIAN, summarize
from riskloom.plans.cleaning import recipes
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def distinct_contacts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Deduplicate the raw contacts, keeping the lowest id for each. No other cleaning is applied."""
    return DuplicateRows(read_table(spark, tables, "contacts_raw"), "id").removed()


def impute_preview(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the value imputed from the raw data for each missing cell, or null if none can be derived."""
    rules = [
        recipes.MARITAL_MODE,
        recipes.MEDIAN_AGE,
        recipes.EDUCATION_MODE,
        recipes.IN_DEFAULT_MODE,
    ]
    plan = FillPlan(read_table(spark, tables, "contacts_raw"), rules, chained=False)
    return plan.preview().select("id", "job", "marital", "column_name", "proposed")


def missing_education_peers(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return contacts with null education, along with the mean age for their job and marital status."""
    raw = read_table(spark, tables, "contacts_raw")
    group_cols = list(recipes.EDUCATION_MODE.by)
    mean_ages = rounded_mean(
        with_unit_counts(raw.dropna(subset=group_cols)), "age", group_cols
    )
    missing_education = lookup_join(
        raw.filter(isnull("education")), mean_ages, group_cols
    )
    return missing_education.select(
        "id", *group_cols, col(PROPOSED).cast("int").alias("peer_age")
    )


def fill_step_counts(
    spark: SparkSession, tables: TableSourceLike, recipe: str = "backoff"
) -> DataFrame:
    """Count the nulls that each step of a cleaning recipe would fill, and those that would remain."""
    return FillPlan(
        read_table(spark, tables, "contacts_raw"), recipes.get_recipe(recipe).fills
    ).summary()


def age_fill_statistics(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compare mean and median age imputation for each job and marital status."""
    group_cols = list(recipes.MEDIAN_AGE.by)
    age_counts = materialize_counts(
        read_table(spark, tables, "contacts_raw").dropna(subset=group_cols),
        *group_cols,
        "age",
    )
    group_counts = age_counts.groupBy(*group_cols).agg(
        total("n", col("age").isNotNull()).alias("n_known"),
        total("n", col("age").isNull()).alias("n_missing"),
    )
    fill_values = summarize(age_counts, "age", group_cols, MEDIAN).select(
        *group_cols,
        col("mean").alias("mean_age"),
        F.round("mean").cast("int").alias("mean_fill"),
        floor("median").cast("int").alias("median_fill"),
    )
    return group_counts.join(fill_values, group_cols, "left")


def housing_mode_lookup(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the mode of ``housing`` and its support for each fine-grained imputation group."""
    rule = recipes.HOUSING_MODE
    counts = count_rows(
        read_table(spark, tables, "contacts_raw"), *rule.by, rule.target
    )
    modes = group_mode(rule.keyed(counts), rule.target, rule.keys)
    return modes.withColumnsRenamed({"age_key": "age", "mode": "housing_mode"})


def housing_backoff_trace(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Return the imputed value for each null ``housing``, and whether the primary or fallback pass supplied it.

    Also publishes the number of nulls remaining after each of the two passes.
    """
    plan = FillPlan(
        read_table(spark, tables, "contacts_raw"),
        [recipes.HOUSING_MODE, recipes.HOUSING_FALLBACK_MODE],
    )
    trace = plan.trace("housing").select(
        "id", "housing", col("step_no").alias("pass_no")
    )
    builders = {"housing_backoff_trace": lambda: trace, "housing_passes": plan.summary}
    return OutputStore(spark, output).publish(builders).read("housing_backoff_trace")
