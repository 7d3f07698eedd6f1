"""Reports comparing balances and default rates by mortgage and personal loan status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.audits import profile_columns
from riskloom.operators.counting import with_unit_counts, level_shares
from riskloom.operators.distributions import histogram
from riskloom.plans.overview.reports import describe_by_default
from riskloom.plans.products.analysis import ProductAnalysis
from riskloom.schemas import FINANCE_COLUMNS
from riskloom.sources.outputs import OutputBuilders, OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def get_segment_report_builders(
    finance: DataFrame, analysis: ProductAnalysis
) -> OutputBuilders:
    """Return the output builders for ``product_risk_report``."""
    return {
        "product_risk_report": analysis.segment_risk,
        "finance_columns": lambda: profile_columns(finance),
        "density_by_mortgage_and_segment": lambda: analysis.densities(
            "housing", "segment"
        ),
    }


def get_control_report_builders(
    finance: DataFrame, analysis: ProductAnalysis
) -> OutputBuilders:
    """Return the output builders for ``product_control_report``."""
    return {
        "product_control_report": analysis.against_control,
        "finance_columns": lambda: profile_columns(finance),
        "finance_statistics": lambda: describe_by_default(
            with_unit_counts(finance), ["age", "balance"]
        ),
        "credit_shares": lambda: level_shares(
            analysis.counts, ["loan", "housing", "in_default"]
        ),
        "fine_balance_histogram": lambda: histogram(analysis.counts, "balance", 200),
        "density_by_loan_and_mortgage": lambda: analysis.densities("loan", "housing"),
    }


def product_risk_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Report the customer count, balance statistics and default rate of each product segment.

    Also publishes the column profile, and balance densities by mortgage and by segment.
    """
    finance = read_table(spark, tables, "contacts").select(*FINANCE_COLUMNS)
    builders = get_segment_report_builders(finance, ProductAnalysis(finance))
    return OutputStore(spark, output).publish(builders).read("product_risk_report")


def product_control_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Compare each segment's mean balance and default rate with the control group, which holds neither product.

    Also publishes summary statistics, null counts, product shares, a histogram and balance densities.
    """
    finance = read_table(spark, tables, "contacts").select(*FINANCE_COLUMNS)
    builders = get_control_report_builders(finance, ProductAnalysis(finance))
    return OutputStore(spark, output).publish(builders).read("product_control_report")


def product_band_risk(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute default rates by product segment, stratified by balance quartile to control for balance."""
    return ProductAnalysis(read_table(spark, tables, "contacts")).risk_within_bands()


def balance_density(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Estimate balance densities by default status, mortgage, loan and segment. Each curve integrates to 1."""
    analysis = ProductAnalysis(read_table(spark, tables, "contacts"))
    return analysis.densities("in_default", "housing", "loan", "segment")
