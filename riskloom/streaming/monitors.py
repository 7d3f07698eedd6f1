"""Streaming monitors for the feed. Each report has a few rows per day and includes late-arriving messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.functions.binning import band_number, band_lower_bound
from riskloom.functions.text import map_values, yes_flag
from riskloom.operators.audits import has_padding
from riskloom.operators.rates import compute_outcome_rates
from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.terms import DEFAULT_OUTCOME
from riskloom.sources.tables import read_table
from riskloom.streaming.feed import deduplicate_messages, read_feed
from riskloom.streaming.sinks import StreamJob

NULL_CHECK_COLUMNS = ("id", "age", "marital", "education", "housing", "in_default")


def stream_daily_quality(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count nulls and padded text per change date, so that a broken input form is detected early.

    Messages with a null ``changed_at`` are written to ``messages_without_time``.
    """
    job = StreamJob(spark, output)
    feed = read_feed(job.outputs, tables, files_per_batch)
    job.append(
        "messages_without_time",
        deduplicate_messages(feed.filter(col("changed_at").isNull())),
    )

    checks = {f"null_{name}": col(name).isNull() for name in NULL_CHECK_COLUMNS} | {
        "n_padded": has_padding(feed)
    }
    dated = feed.filter(col("changed_at").isNotNull()).withColumn(
        "change_date", col("changed_at").cast("date")
    )
    messages = deduplicate_messages(
        dated.withColumns(checks).select("message_id", "change_date", *checks)
    )
    counts = [count("*").alias("n"), *[count_if(name).alias(name) for name in checks]]
    read_report = job.replace(
        "daily_quality", messages.groupBy("change_date").agg(*counts)
    )
    job.run()
    return read_report()


def stream_band_monitor(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compare each delivery's default rate with the clean table's baseline, using that table's balance quartiles.

    The baseline bands and rates are persisted on the first run and are never updated by the stream.
    """

    def compute_baseline_bands() -> DataFrame:
        balances = BalanceAnalysis(read_table(spark, tables, "contacts"))
        lower_bound = band_lower_bound("band_no", balances.spread.quartile_cuts).alias(
            "cut_from"
        )
        return balances.quartile_bands().select("band_no", lower_bound, "default_pct")

    job = StreamJob(spark, output)
    bands = sorted(
        job.outputs.stage("baseline_bands", compute_baseline_bands).collect()
    )
    banded = read_feed(job.outputs, tables, files_per_batch).select(
        "message_id",
        "delivered_on",
        band_number("balance", [band.cut_from for band in bands[1:]]).alias("band_no"),
        yes_flag("in_default").alias("in_default"),
        lit(1).alias("n"),
    )
    rates = compute_outcome_rates(
        deduplicate_messages(banded.dropna(subset="band_no")),
        DEFAULT_OUTCOME,
        ["delivered_on", "band_no"],
    )
    baseline = map_values(
        "band_no", {band.band_no: band.default_pct for band in bands}
    ).cast("double")
    read_report = job.replace("band_rates", rates.withColumn("baseline_pct", baseline))
    job.run()
    return read_report()
