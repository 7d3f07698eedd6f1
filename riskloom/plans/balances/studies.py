"""Two report jobs that assess whether customers with lower balances are more likely to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.audits import profile_columns
from riskloom.operators.counting import with_unit_counts, level_shares
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.modelling.analysis import BalanceModels
from riskloom.plans.overview.reports import compute_box_plots, describe_by_default
from riskloom.schemas import FINANCE_COLUMNS
from riskloom.sources.outputs import OutputBuilders, OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def get_band_report_builders(
    finance_df: DataFrame, analysis: BalanceAnalysis
) -> OutputBuilders:
    """Return the output builders for ``balance_band_report``."""
    return {
        "balance_band_report": analysis.six_against_four_bands,
        "finance_columns": lambda: profile_columns(finance_df),
        "finance_statistics": lambda: describe_by_default(
            with_unit_counts(finance_df), ["age", "balance"]
        ),
        "default_shares": lambda: level_shares(
            with_unit_counts(finance_df), ["in_default"]
        ),
        "balance_histogram_by_default": analysis.histogram_by_default,
        "balance_boxes": lambda: compute_box_plots(analysis.counts, "balance"),
        "balance_outlier_summary": analysis.outliers,
    }


def get_odds_report_builders(models: BalanceModels) -> OutputBuilders:
    """Return the output builders for ``balance_risk_report``."""
    analysis = models.balances
    return {
        "logit_fit": models.logit_summary,
        "logit_score": models.logit_scores,
        "balance_risk_report": analysis.quartile_odds,
        "balance_outlier_summary": analysis.outliers,
        "raw_and_log_band_risk": analysis.raw_against_log_bands,
        "equal_width_bin_risk": analysis.equal_width_rates,
        "band_chi_square": analysis.quartile_independence,
        "enriched_contacts.csv": analysis.enriched_rows,
    }


def balance_band_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Compare default rates in six balance bands before and after merging the outlier bands into their neighbours.

    Also publishes the supporting column profile, summary statistics, share of defaulters, histogram,
    box plot statistics and IQR fences.
    """
    finance_df = read_table(spark, tables, "contacts").select(*FINANCE_COLUMNS)
    builders = get_band_report_builders(finance_df, BalanceAnalysis(finance_df))
    return OutputStore(spark, output).publish(builders).read("balance_band_report")


def balance_risk_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Return default rates, odds and odds ratios by balance quartile.

    Also publishes supporting results: an outlier summary, default rates on a log scale and in equal-width
    bins, a chi-square test, a logistic regression with its holdout scores, and the banded rows as CSV.
    """
    builders = get_odds_report_builders(
        BalanceModels(read_table(spark, tables, "contacts"))
    )
    return OutputStore(spark, output).publish(builders).read("balance_risk_report")
