"""Default rates by balance under several binning schemes, with significance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.binning import band_lower_bound
from riskloom.functions.text import normalize_text
from riskloom.operators.counting import with_unit_counts, materialize_counts
from riskloom.operators.quantiles import QUARTILES
from riskloom.operators.rates import band_rates, compute_group_band_rates
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.terms import DEFAULT_OUTCOME, RISK_BINS, WIDER_RISK_BINS
from riskloom.sources.tables import TableSourceLike, read_table


def band_summary(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the size, default rate and observed range of the six balance bands cut at the quartiles and IQR fences."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).band_summary()


def log_band_risk(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return default rates for six bands of the shifted log balance, which reduces the effect of large balances."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).log_bands()


def raw_and_log_band_risk(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """The six bands on raw and on log balance side by side, with the gap between their default rates."""
    return BalanceAnalysis(
        read_table(spark, tables, "contacts")
    ).raw_against_log_bands()


def equal_width_bin_risk(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return default rates for 15 equal-width bins of balance and 10 of shifted log balance."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).equal_width_rates()


def threshold_risk_report(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the default rate per 100-euro bin around zero, with the percent change from the next higher bin."""
    is_in_range = RISK_BINS.covers("balance") | WIDER_RISK_BINS.covers("balance")
    return BalanceAnalysis(
        read_table(spark, tables, "contacts").filter(is_in_range)
    ).threshold_rates()


def adjacent_bin_z_test(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """At each 100-euro edge, whether the default rates on its two sides differ by more than chance."""
    return BalanceAnalysis(
        read_table(spark, tables, "contacts").filter(RISK_BINS.covers("balance"))
    ).threshold_z_tests()


def band_chi_square(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return observed and expected counts by balance quartile and default status, with a test of independence."""
    return BalanceAnalysis(
        read_table(spark, tables, "contacts")
    ).quartile_independence()


def balance_cutoff_sweep(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Count the customers flagged and defaults captured at or below each balance cutoff."""
    return BalanceAnalysis(read_table(spark, tables, "contacts")).cutoff_sweep()


def job_band_risk(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return default rates by job and balance quartile, with quartiles computed per job."""
    contacts = read_table(spark, tables, "contacts").dropna(subset=["job", "balance"])
    counts = materialize_counts(
        contacts, normalize_text("job").alias("job_key"), "balance", "in_default"
    )
    return compute_group_band_rates(
        counts, DEFAULT_OUTCOME, "balance", ["job_key"]
    ).select(
        "job_key",
        "band_no",
        "min_balance",
        "max_balance",
        "n",
        "defaults",
        "default_pct",
    )


def approx_band_risk(
    spark: SparkSession, tables: TableSourceLike, rank_error: float = 0.0005
) -> DataFrame:
    """Return default rates by approximate balance quartile. Counts are exact for the estimated cut points."""
    contacts = read_table(spark, tables, "contacts")
    cuts = contacts.approxQuantile("balance", list(QUARTILES.values()), rank_error) or [
        None
    ] * len(QUARTILES)
    lower_bound = band_lower_bound("band_no", cuts).cast("int").alias("cut_from")
    bands = band_rates(with_unit_counts(contacts), DEFAULT_OUTCOME, "balance", cuts)
    return bands.select("band_no", lower_bound, "n", "defaults", "default_pct")
