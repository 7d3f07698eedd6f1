"""Data quality checks on the weekly feed. Redelivered messages keep their ``message_id`` and are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, lag

from riskloom.functions.binning import band_number
from riskloom.functions.ratios import percent_change, total
from riskloom.operators.counting import with_unit_counts, crosstab, materialize_counts
from riskloom.operators.distributions import stability_index
from riskloom.operators.duplicates import match_known_records
from riskloom.operators.encoding import encode_flags
from riskloom.operators.quantiles import QUARTILES, summarize
from riskloom.operators.rates import compute_outcome_rates
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.terms import DEFAULT_OUTCOME
from riskloom.schemas import FLAG_COLUMNS
from riskloom.sources.tables import TableSourceLike, read_table

DAYS_BETWEEN_DELIVERIES = 7


def already_known_contacts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return feed messages that match a contact in the clean table, under the same or a different id."""
    messages = encode_flags(read_table(spark, tables, "contact_feed"), FLAG_COLUMNS)
    matched = match_known_records(messages, read_table(spark, tables, "contacts"), "id")
    return matched.select(
        "message_id", "id", "n_matches", "known_id", "same_id"
    ).distinct()


def delivery_comparison(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each delivery's total and late counts, balance quartiles, default rate and change from the prior rate."""
    feed = encode_flags(read_table(spark, tables, "contact_feed"), ["in_default"])
    is_late = (
        datediff("delivered_on", col("changed_at").cast("date"))
        > DAYS_BETWEEN_DELIVERIES
    )
    group_cols = ("delivered_on", "is_late", "balance", "in_default")
    counts = materialize_counts(
        feed.withColumn("is_late", is_late)
        .select("message_id", *group_cols)
        .distinct(),
        *group_cols,
    )

    delivery_stats = compute_outcome_rates(
        counts,
        DEFAULT_OUTCOME,
        ["delivered_on"],
        total("n", col("is_late")).alias("n_late"),
    )
    quartiles = summarize(counts, "balance", ["delivered_on"]).select(
        "delivered_on", *QUARTILES
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    previous_rate = lag("default_pct").over(Window.orderBy("delivered_on"))
    rate_change = percent_change("default_pct", previous_rate).alias(
        "default_change_pct"
    )
    return delivery_stats.join(quartiles, "delivered_on", "left").select(
        "delivered_on", "n", "n_late", *QUARTILES, "default_pct", rate_change
    )


def delivery_stability(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute each delivery's population stability index (PSI) against the clean table's balance quartiles.

    By convention, a PSI below 0.1 indicates no drift, and one above 0.25 calls for rebinning and retraining.
    """
    balance_analysis = BalanceAnalysis(read_table(spark, tables, "contacts"))
    baseline = {
        f"n_{band.band}": band.n
        for band in sorted(balance_analysis.quartile_bands().collect())
    }
    band = band_number("balance", balance_analysis.spread.quartile_cuts).alias(
        "band_no"
    )
    messages = read_table(spark, tables, "contact_feed").select(
        "message_id", "delivered_on", band
    )
    band_columns = {name: band_no for band_no, name in enumerate(baseline, start=1)}
    band_counts = crosstab(
        with_unit_counts(messages.dropna().distinct()),
        ["delivered_on"],
        "band_no",
        band_columns,
    )
    return band_counts.withColumn("stability_index", stability_index(baseline))
