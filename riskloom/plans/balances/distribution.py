"""Balance distribution reports: value counts, histograms, densities and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.operators.audits import profile_columns
from riskloom.operators.counting import count_rows, roll_up, materialize_counts
from riskloom.operators.distributions import automatic_bins
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import add_row_numbers
from riskloom.operators.quantiles import (
    flag_outliers,
    remove_outliers,
    compute_distribution_stats,
    summarize,
)
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.schemas import DEMOGRAPHIC_COLUMNS, FINANCE_COLUMNS
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def balance_value_counts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Rank distinct balances by customer count to reveal spikes at values such as zero."""
    balances = read_table(spark, tables, "contacts").filter(col("balance").isNotNull())
    return add_row_numbers(
        count_rows(balances, "balance"), [desc("n"), "balance"]
    ).drop("place_total")


def balance_histogram(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return balance histograms with 40 and 200 equal-width bins."""
    analysis = BalanceAnalysis(read_table(spark, tables, "contacts"))
    return analysis.histogram(40).unionByName(analysis.histogram(200))


def balance_histogram_by_default(
    spark: SparkSession, tables: TableSourceLike
) -> DataFrame:
    """Count defaulters and non-defaulters in shared, automatically sized bins. Empty bins are omitted."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).histogram_by_default()


def approx_log_density(
    spark: SparkSession, tables: TableSourceLike, tolerance: float = 0.005
) -> DataFrame:
    """Estimate raw and shifted log balance densities, each within ``tolerance`` relative to its peak."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).raw_and_log_density(
        tolerance
    )


def balance_outlier_summary(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the balance quartiles and IQR fences, with the count, mean and median of the outliers."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).outliers()


def outlier_composition_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Return a histogram of the balances outside the IQR fences, with their overall summary statistics on each row.

    Empty bins are omitted. Also publishes the outliers' share of all balances, summary statistics for their
    numeric finance columns, and the data type and non-null count of each finance column.
    """
    contacts = read_table(spark, tables, "contacts").select(*FINANCE_COLUMNS)
    analysis = BalanceAnalysis(contacts)
    is_outlier = ~analysis.spread.within_fences("balance")

    def build_histogram() -> DataFrame:
        counts = analysis.counts.filter(is_outlier)
        bins = automatic_bins(compute_distribution_stats(counts, "balance"))
        bin_counts = roll_up(
            counts.withColumn("bin_no", bins.number("balance")), "bin_no"
        ).withColumns(bins.edges("bin_no"))
        summary = summarize(counts, "balance").withColumnRenamed("n", "n_outliers")
        return join_group_stats(
            bin_counts.select("bin_no", "lo", "hi", "n"), summary, ()
        )

    def build_statistics() -> DataFrame:
        numeric_cols = [
            name for name in FINANCE_COLUMNS if name not in DEMOGRAPHIC_COLUMNS
        ]
        unpivoted = contacts.filter(is_outlier).unpivot(
            [], numeric_cols, "column_name", "value"
        )
        return summarize(
            materialize_counts(unpivoted, "column_name", "value"),
            "value",
            ["column_name"],
        )

    builders = {
        "outlier_composition_report": build_histogram,
        "balance_outlier_summary": analysis.outliers,
        "outlier_statistics": build_statistics,
        "outlier_column_profile": lambda: profile_columns(contacts.filter(is_outlier)),
    }
    return (
        OutputStore(spark, output).publish(builders).read("outlier_composition_report")
    )


def balance_outlier_flags(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each customer's balance with a flag for values outside the IQR fences."""
    return flag_outliers(
        read_table(spark, tables, "contacts").select("id", "balance"), "balance"
    )


def trim_balance_outliers(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the finance columns for customers whose balance is non-null and within the IQR fences."""
    return remove_outliers(
        read_table(spark, tables, "contacts").select(*FINANCE_COLUMNS), "balance"
    )
