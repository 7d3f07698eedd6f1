"""Product segment analysis based on counts by balance, default status, mortgage and loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull

from riskloom.functions.binning import band_number
from riskloom.functions.ratios import percent, weighted_mean
from riskloom.operators.counting import stack_levels, materialize_counts
from riskloom.operators.distributions import kernel_density
from riskloom.operators.quantiles import MEDIAN, compute_distribution_stats, summarize
from riskloom.operators.rates import (
    add_change_from_control,
    compute_outcome_rates,
    compute_level_rates,
)
from riskloom.plans.terms import (
    DEFAULT_OUTCOME,
    FOUR_BANDS,
    SEGMENTS,
    segment_name,
    segment_number,
)
from riskloom.runtime import computed_once

CONTROL_SEGMENT = SEGMENTS.index("neither") + 1


class ProductAnalysis:
    """Reports by product segment that share a single table scan."""

    def __init__(self, contacts: DataFrame):
        self._contacts = contacts

    @computed_once
    def counts(self) -> DataFrame:
        """The frequency table shared by all reports, with a ``segment_no`` column."""
        counts = materialize_counts(
            self._contacts, "balance", "in_default", "housing", "loan"
        )
        return counts.withColumn("segment_no", segment_number())

    def segment_risk(self) -> DataFrame:
        """Compute the count, share, balance statistics and default rate of each non-empty segment in ``SEGMENTS``."""
        balance_stats = summarize(
            self.counts, "balance", ["segment_no"], MEDIAN
        ).withColumnRenamed("n", "n_balance")
        default_rates = compute_outcome_rates(
            self.counts, DEFAULT_OUTCOME, ["segment_no"]
        )
        # Both sides have one row per segment, so the broadcast and the unpartitioned window stay small.
        return default_rates.join(
            broadcast(balance_stats), "segment_no", "left"
        ).select(
            "segment_no",
            segment_name(),
            "n",
            percent("n", F.sum("n").over(Window.partitionBy())).alias("share_pct"),
            zeroifnull("n_balance").alias("n_balance"),
            col("mean").alias("mean_balance"),
            col("median").alias("median_balance"),
            col("lowest").alias("min_balance"),
            col("highest").alias("max_balance"),
            "defaults",
            "default_pct",
        )

    def against_control(self) -> DataFrame:
        """Compute each segment's mean balance and default rate, and their percent change from ``CONTROL_SEGMENT``."""
        segments = compute_outcome_rates(
            self.counts,
            DEFAULT_OUTCOME,
            ["segment_no"],
            weighted_mean("balance").alias("mean_balance"),
        )
        return add_change_from_control(
            segments.select(
                "segment_no", segment_name(), "mean_balance", "default_pct"
            ),
            col("segment_no") == CONTROL_SEGMENT,
            {"balance_change_pct": "mean_balance", "default_change_pct": "default_pct"},
        )

    def risk_within_bands(self) -> DataFrame:
        """Compare each segment's default rate with the control segment's within each balance quartile."""
        quartile_cuts = compute_distribution_stats(self.counts, "balance").quartile_cuts
        levels = {
            "band_no": range(1, len(FOUR_BANDS) + 1),
            "segment_no": range(1, len(SEGMENTS)),
        }
        default_rates = compute_level_rates(
            self.counts.withColumn("band_no", band_number("balance", quartile_cuts)),
            DEFAULT_OUTCOME,
            levels,
        )
        is_control = col("segment_no") == CONTROL_SEGMENT
        return add_change_from_control(
            default_rates, is_control, {"change_pct": "default_pct"}, by=["band_no"]
        )

    def densities(self, *group_columns: str) -> DataFrame:
        """Compute kernel density estimates of balance for each level of the given flag columns or ``segment``."""
        unpivoted = stack_levels(
            self.counts.select("*", segment_name()),
            group_columns,
            ["balance", "n"],
            "split_by",
        )
        return kernel_density(unpivoted, "balance", ["split_by", "level"])
