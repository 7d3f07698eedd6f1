"""Analyses derived from customer counts by balance and default status."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from riskloom.functions.binning import (
    EqualWidthBins,
    FixedWidthBins,
    band_number,
    band_label,
    band_lower_bound,
    shifted_log,
)
from riskloom.functions.ratios import percent
from riskloom.functions.text import interval_label, recode_values
from riskloom.operators import distributions, quantiles, rates, significance
from riskloom.operators.counting import crosstab, materialize_counts
from riskloom.operators.joins import join_group_stats, join_summaries
from riskloom.plans.terms import (
    DEFAULT_OUTCOME,
    FOUR_BANDS,
    RISK_BINS,
    SIX_BANDS,
    WIDER_RISK_BINS,
)
from riskloom.runtime import computed_once, materialize
from riskloom.schemas import FINANCE_COLUMNS

BALANCE_BIN_COUNT = 15
LOG_BIN_COUNT = 10
_DEFAULT_STATUSES = {"defaults": 1, "others": 0}


class BalanceAnalysis:
    """Reports on contacts with a non-null balance. All reports share a single table scan.

    ``extra_keys`` adds grouping keys to the frequency table so that other analyses can reuse the scan.
    """

    def __init__(self, contacts: DataFrame, *extra_keys: Column | str):
        self._contacts = contacts.filter(col("balance").isNotNull())
        self._also_by = extra_keys

    @computed_once
    def counts(self) -> DataFrame:
        """The frequency table shared by the reports."""
        return materialize_counts(
            self._contacts, "balance", "in_default", *self._also_by
        )

    @computed_once
    def limits(self) -> tuple[int, int]:
        """The minimum and maximum balance, or ``(0, 0)`` if there are no balances."""
        min_balance, max_balance = self.counts.agg(
            F.min("balance"), F.max("balance")
        ).first()
        return min_balance or 0, max_balance or 0

    @computed_once
    def spread(self) -> quantiles.DistributionStats:
        """The quartiles and IQR fences of the balances."""
        return quantiles.compute_distribution_stats(self.counts, "balance")

    @computed_once
    def log_spread(self) -> quantiles.DistributionStats:
        """The quartiles and IQR fences of the shifted log balances."""
        return quantiles.compute_distribution_stats(
            self.counts, "balance", scale=self._log
        )

    def outliers(self) -> DataFrame:
        """Return a one-row summary of the balances outside the IQR fences."""
        return quantiles.summarize_outliers(self.counts, "balance", self.spread)

    def histogram(self, n_bins: int) -> DataFrame:
        """Count the customers in each of ``n_bins`` equal-width bins."""
        return distributions.histogram(self.counts, "balance", n_bins)

    def histogram_by_default(self) -> DataFrame:
        """Count defaulters and non-defaulters in shared bins. Sample size and spread determine the bin count."""
        bins = distributions.automatic_bins(self.spread)
        table = self._by_status(bins.number("balance"), "bin_no")
        return table.withColumns(bins.edges("bin_no")).select(
            "bin_no", "lo", "hi", *_DEFAULT_STATUSES
        )

    def raw_and_log_density(self, tolerance: float) -> DataFrame:
        """Estimate raw and shifted log balance densities, each within ``tolerance`` relative to its peak."""
        measures = self.counts.select(
            "n", col("balance").cast("double"), self._log("balance").alias("log")
        )
        stacked = measures.unpivot("n", ["balance", "log"], "measure", "value")
        return distributions.kernel_density(
            stacked, "value", ["measure"], tolerance=tolerance
        )

    def quartile_bands(self) -> DataFrame:
        """Return the size and default rate of each of the four quartile bands."""
        bands = rates.band_rates(
            self.counts, DEFAULT_OUTCOME, "balance", self.spread.quartile_cuts
        )
        return bands.select(
            "band_no",
            band_label("band_no", FOUR_BANDS).alias("band"),
            "n",
            "defaults",
            "default_pct",
        )

    def quartile_odds(self) -> DataFrame:
        """Return ``quartile_bands`` with the odds of default and their change between adjacent bands."""
        return rates.compare_odds(self.quartile_bands(), DEFAULT_OUTCOME).drop(
            "odds_ratio_to_previous"
        )

    def quartile_independence(self) -> DataFrame:
        """Return observed and expected counts by quartile band and default status, with the overall chi-square test."""
        observed = materialize(
            self._by_status(
                band_number("balance", self.spread.quartile_cuts), "band_no"
            )
        )
        table = significance.add_expected_counts(observed, list(_DEFAULT_STATUSES))
        test_result = significance.chi_square_test(table, list(_DEFAULT_STATUSES)).drop(
            "n"
        )
        cells = [
            struct(
                lit(status).cast("tinyint").alias("in_default"),
                col(name).alias("observed"),
                col(f"expected_{name}").alias("expected"),
            )
            for name, status in _DEFAULT_STATUSES.items()
        ]
        unpivoted = table.select("band_no", inline(array(*cells))).filter(
            col("expected") > 0
        )
        return join_group_stats(unpivoted, test_result, ())

    def band_summary(self) -> DataFrame:
        """Return the size, default rate and observed range of the six bands cut at the quartiles and IQR fences."""
        bands = self._six_bands("balance", self.spread)
        return bands.select(
            "band_no", "band", "n", "default_pct", "min_balance", "max_balance"
        )

    def six_against_four_bands(self) -> DataFrame:
        """The six bands' default rates, and what they become when the outer two join their neighbours."""
        merged_band = recode_values("band", {"very_low": "low", "very_high": "high"})
        window = Window.partitionBy(merged_band)
        merged_rate = when(
            col("band") == merged_band,
            percent(F.sum("defaults").over(window), F.sum("n").over(window)),
        )
        return (
            self._six_bands("balance", self.spread)
            .select(
                "band_no",
                "band",
                "n",
                "defaults",
                "default_pct",
                merged_rate.alias("merged_pct"),
            )
            .withColumn("gap", col("merged_pct") - col("default_pct"))
        )

    def log_bands(self) -> DataFrame:
        """The default rates of six bands cut on the shifted log balance."""
        log_from = band_lower_bound("band_no", self.log_spread.fence_cuts).alias(
            "log_from"
        )
        bands = self._six_bands("log", self.log_spread)
        return bands.select("band_no", "band", log_from, "n", "defaults", "default_pct")

    def raw_against_log_bands(self) -> DataFrame:
        """Join ``band_summary`` to ``log_bands`` and add the difference between their default rates."""
        columns = ("band_no", "band", "n", "default_pct")
        summaries = {
            "raw": self.band_summary().select(*columns),
            "log": self.log_bands().select(*columns),
        }
        joined = join_summaries(summaries, ["band_no", "band"])
        return joined.withColumn("gap", col("default_pct_log") - col("default_pct_raw"))

    def equal_width_rates(self) -> DataFrame:
        """Return default rates in equal-width bins of raw and log balance, or no rows if balances do not vary."""
        min_balance, max_balance = self.limits
        log_limits = [math.log(limit + abs(min_balance) + 1) for limit in self.limits]
        raw_rates = self._equal_bin_rates(
            "balance",
            EqualWidthBins(
                min_balance, max_balance, BALANCE_BIN_COUNT, right_closed=True
            ),
        )
        log_rates = self._equal_bin_rates(
            "log", EqualWidthBins(*log_limits, LOG_BIN_COUNT, right_closed=True)
        )
        return raw_rates.unionByName(log_rates).filter(lit(min_balance < max_balance))

    def threshold_rates(self) -> DataFrame:
        """Return default rates per 100-euro bin on both grids, with the percent change from the next higher bin."""
        return self._falling_step_rates(RISK_BINS).unionByName(
            self._falling_step_rates(WIDER_RISK_BINS)
        )

    def threshold_z_tests(self) -> DataFrame:
        """Run a z-test on the difference in default rate at each inner edge of ``RISK_BINS``."""
        return significance.adjacent_z_tests(
            rates.compute_bin_rates(self.counts, DEFAULT_OUTCOME, "balance", RISK_BINS),
            DEFAULT_OUTCOME,
        )

    def cutoff_sweep(self) -> DataFrame:
        """Evaluate each distinct balance as a cutoff that predicts default at or below it."""
        return rates.cutoff_sweep(self.counts, DEFAULT_OUTCOME, "balance")

    def enriched_rows(self) -> DataFrame:
        """Return each contact's credit columns with its log balance and its band and bin assignments."""
        bins = EqualWidthBins(*self.limits, BALANCE_BIN_COUNT, right_closed=True)
        return self._contacts.select(
            *[name for name in FINANCE_COLUMNS if name != "deposit"],
            self._log("balance").alias("balance_log"),
            band_label(
                band_number("balance", self.spread.quartile_cuts), FOUR_BANDS
            ).alias("band"),
            band_number(self._log("balance"), self.log_spread.fence_cuts).alias(
                "log_band_no"
            ),
            bins.number("balance").cast("int").alias("bin_no"),
        )

    def _log(self, balance: Column | str) -> Column:
        return shifted_log(balance, self.limits[0])

    def _counts_of(self, measure: str) -> DataFrame:
        return (
            self.counts.withColumn("log", self._log("balance"))
            if measure == "log"
            else self.counts
        )

    def _by_status(self, group_expr: Column, group_col: str) -> DataFrame:
        return crosstab(
            self.counts.withColumn(group_col, group_expr),
            [group_col],
            "in_default",
            _DEFAULT_STATUSES,
        )

    def _six_bands(self, measure: str, stats: quantiles.DistributionStats) -> DataFrame:
        bands = rates.band_rates(
            self._counts_of(measure), DEFAULT_OUTCOME, measure, stats.fence_cuts
        )
        return bands.withColumn("band", band_label("band_no", SIX_BANDS))

    def _equal_bin_rates(self, measure: str, bins: EqualWidthBins) -> DataFrame:
        binned = self._counts_of(measure).withColumn(
            "bin_no", bins.number(measure).cast("int")
        )
        bin_rates = rates.compute_level_rates(
            binned, DEFAULT_OUTCOME, {"bin_no": range(1, bins.count + 1)}
        )
        edges = bins.edges("bin_no")
        # Bins are left-open, so report the first bin's lower edge as slightly below the minimum value.
        lo = edges["lo"] - when(col("bin_no") == 1, bins.span / 1000).otherwise(0.0)
        return bin_rates.select(
            lit(measure).alias("measure"),
            "bin_no",
            lo.alias("lo"),
            edges["hi"].alias("hi"),
            "n",
            "default_pct",
        )

    def _falling_step_rates(self, bins: FixedWidthBins) -> DataFrame:
        bin_rates = rates.compute_bin_rates(
            self.counts, DEFAULT_OUTCOME, "balance", bins
        )
        label = interval_label(col("hi") - bins.width, "hi").alias("label")
        return rates.add_change_from_previous(
            bin_rates, "default_pct", desc("hi"), "change_pct"
        ).select(
            lit(f"to_{bins.stop}").alias("grid"),
            "hi",
            label,
            "n",
            "default_pct",
            "change_pct",
        )
