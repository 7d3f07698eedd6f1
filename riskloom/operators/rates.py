"""Rates and odds of a binary outcome per group, and comparisons between groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, try_divide, when

from riskloom.functions.binning import FixedWidthBins, band_number
from riskloom.functions.ratios import odds, percent, percent_change, total
from riskloom.operators.counting import stack_levels
from riskloom.operators.frames import complete_combinations
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import add_running_counts
from riskloom.operators.quantiles import QUARTILES, summarize
from riskloom.runtime import materialize


@dataclass(frozen=True)
class Outcome:
    """A binary (0/1) column and the output column names for its positive count and rate."""

    flag: str
    count: str
    rate: str

    def ones(self) -> Column:
        """Return an aggregate over a frequency table that sums ``n`` where the flag is 1."""
        return total("n", col(self.flag) == 1)


def compute_outcome_rates(
    counts: DataFrame, outcome: Outcome, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the size, positive count, percentage rate and any ``extra_aggs`` for each observed group."""
    return counts.groupBy(*by).agg(
        total("n").alias("n"),
        outcome.ones().alias(outcome.count),
        percent(outcome.ones(), total("n")).alias(outcome.rate),
        *extra_aggs,
    )


def compute_level_rates(
    counts: DataFrame,
    outcome: Outcome,
    levels: Mapping[str, Sequence[Any]],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``compute_outcome_rates`` for exactly the given levels, including those with no rows."""
    for key, values in levels.items():
        counts = counts.filter(col(key).isin(*values))
    return complete_combinations(
        compute_outcome_rates(counts, outcome, list(levels), *extra_aggs),
        levels,
        {outcome.count: 0},
    )


def band_rates(
    counts: DataFrame, outcome: Outcome, value_col: str, cuts: Sequence[float | None]
) -> DataFrame:
    """Return the outcome rate and observed min and max for every ``band_no`` defined by ``cuts``."""
    banded = counts.withColumn("band_no", band_number(value_col, cuts))
    return compute_level_rates(
        banded, outcome, {"band_no": range(1, len(cuts) + 2)}, *_min_max_aggs(value_col)
    )


def compute_group_band_rates(
    counts: DataFrame, outcome: Outcome, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return outcome rates by quartile band, using per-group quartiles. Empty bands are omitted."""
    cuts = summarize(counts, value_col, by).select(*by, *QUARTILES)
    band = band_number(value_col, [col(name) for name in QUARTILES]).alias("band_no")
    with_cuts = join_group_stats(counts.dropna(subset=value_col), cuts, by)
    return compute_outcome_rates(
        with_cuts, outcome, [*by, band], *_min_max_aggs(value_col)
    )


def compute_bin_rates(
    counts: DataFrame, outcome: Outcome, value_col: str, bins: FixedWidthBins
) -> DataFrame:
    """Return the outcome rate for every bin, keyed by its upper edge ``hi``."""
    return compute_level_rates(
        counts.withColumn("hi", bins.upper_edge(value_col)),
        outcome,
        {"hi": bins.upper_edges},
    )


def compute_take_up_rates(
    df: DataFrame, dimensions: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Return the row count and every ``<flag>_pct`` for each non-null level of each dimension, in one scan."""
    stacked = stack_levels(df, dimensions, keep=flags, name="dimension").dropna(
        subset="level"
    )
    rates = [percent(F.sum(flag), F.count("*")).alias(f"{flag}_pct") for flag in flags]
    return stacked.groupBy("dimension", "level").agg(F.count("*").alias("n"), *rates)


def compare_odds(bands: DataFrame, outcome: Outcome) -> DataFrame:
    """Add odds and adjacent-band comparisons to the small DataFrame returned by ``band_rates``.

    ``odds_step`` is a waterfall series: the first band's odds, then each band's difference from the previous one.
    """
    window = Window.orderBy("band_no")
    band_odds = odds(outcome.count, "n")
    ratio_to_next = try_divide(band_odds, lead(band_odds).over(window))
    return bands.withColumns(
        {
            "odds": band_odds,
            "odds_ratio_to_next": ratio_to_next,
            "odds_ratio_to_previous": try_divide(
                band_odds, lag(band_odds).over(window)
            ),
            "odds_excess_pct": (ratio_to_next - 1) * 100,
            "odds_step": band_odds - lag(band_odds, 1, 0.0).over(window),
        }
    )


def add_change_from_previous(
    bins: DataFrame, value_col: str, order: Column | str, output_col: str
) -> DataFrame:
    """Add the percent change in ``value_col`` from the previous row to a small binned report.

    Nulls are forward-filled for the comparison. The change is 0 for the first row and for unchanged
    values, and null when the value changes from 0.
    """
    window = Window.orderBy(order)
    previous = last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_changed = col(value_col) != previous
    return bins.withColumn(
        output_col,
        when(has_changed, percent_change(value_col, previous)).otherwise(0.0),
    )


def add_change_from_control(
    groups: DataFrame,
    is_control: Column,
    change_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add percent changes relative to each ``by`` group's single control row, or null if it has none.

    ``change_cols`` maps each output column to the metric column it compares.
    """
    groups = materialize(groups)
    baselines = [col(metric).alias(name) for name, metric in change_cols.items()]
    with_baselines = join_group_stats(
        groups, groups.filter(is_control).select(*by, *baselines), by
    )
    return with_baselines.withColumns(
        {name: percent_change(metric, name) for name, metric in change_cols.items()}
    )


def cutoff_sweep(counts: DataFrame, outcome: Outcome, value_col: str) -> DataFrame:
    """Evaluate every distinct value as the ``cutoff`` of a rule that flags all rows at or below it.

    Returns the predicted positives (``flagged``), true positives (``caught``), recall (``caught_pct``), and
    the outcome rate among flagged and unflagged rows.
    """
    per_value = compute_outcome_rates(
        counts.dropna(subset=value_col), outcome, [value_col]
    )
    cumulative = add_running_counts(
        per_value, value_col, {"flagged": "n", "caught": outcome.count}
    )
    false_negatives = col("caught_total") - col("caught")
    unflagged = col("flagged_total") - col("flagged")
    return cumulative.select(
        col(value_col).alias("cutoff"),
        "flagged",
        "caught",
        percent("caught", "flagged").alias(f"flagged_{outcome.rate}"),
        percent("caught", "caught_total").alias("caught_pct"),
        percent(false_negatives, unflagged).alias(f"rest_{outcome.rate}"),
    )


def _min_max_aggs(value_col: str) -> tuple[Column, Column]:
    return F.min(value_col).alias(f"min_{value_col}"), F.max(value_col).alias(
        f"max_{value_col}"
    )
