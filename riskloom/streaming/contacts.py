"""Streaming jobs that clean, deduplicate and score contacts.

Imputation values and models fitted on the clean table are persisted on the first run, so messages are
processed consistently across restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.models.logit import LogitModel, fit_logit
from riskloom.operators.counting import count_rows, materialize_counts
from riskloom.operators.encoding import encode_flags
from riskloom.operators.imputation import required_columns
from riskloom.operators.joins import Lookup
from riskloom.plans.cleaning.recipes import BASIC
from riskloom.schemas import CONTACT_DETAIL_COLUMNS, FINANCE_COLUMNS, FLAG_COLUMNS
from riskloom.sources.tables import read_table
from riskloom.streaming.feed import deduplicate_messages, read_feed
from riskloom.streaming.sinks import StreamJob


def stream_clean_contacts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Impute missing marital status, age and education from the clean table, and encode each message's flags."""
    job = StreamJob(spark, output)
    imputers = {f"{imputer.target}_fill": imputer for imputer in BASIC.fills}
    donor_counts_df = job.outputs.stage(
        "donors",
        lambda: count_rows(
            read_table(spark, tables, "contacts"), *required_columns(BASIC.fills)
        ),
    )
    job.outputs.publish(
        {
            name: partial(imputer.learn, donor_counts_df)
            for name, imputer in imputers.items()
        }
    )

    feed_df = read_feed(job.outputs, tables, files_per_batch)
    messages_df = deduplicate_messages(feed_df.select("message_id", *FINANCE_COLUMNS))
    for name, imputer in imputers.items():
        messages_df = imputer.apply(
            messages_df, Lookup(job.outputs.read(name), imputer.keys, stored=True)
        )
    read_cleaned_messages = job.append(
        "cleaned_messages", encode_flags(messages_df, FLAG_COLUMNS)
    )
    job.run()
    return read_cleaned_messages()


def stream_deduplicate(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of the feed's contacts, regardless of how far apart duplicates arrive.

    The stored ``distinct_contacts`` table includes all contact detail columns. The returned DataFrame has
    each contact's first message ID, lowest ID and message count.
    """
    job = StreamJob(spark, output)
    contacts_df = (
        deduplicate_messages(read_feed(job.outputs, tables, files_per_batch))
        .groupBy(*CONTACT_DETAIL_COLUMNS)
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.min("id").alias("kept_id"),
            count("*").alias("n_messages"),
        )
    )
    read_distinct_contacts = job.upsert(
        "distinct_contacts", contacts_df, CONTACT_DETAIL_COLUMNS, version="n_messages"
    )
    job.run()
    return read_distinct_contacts().drop(*CONTACT_DETAIL_COLUMNS)


def stream_default_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fit a logistic regression of default on balance using the clean table, and score messages with the saved model."""

    def fit_model() -> DataFrame:
        counts_df = materialize_counts(
            read_table(spark, tables, "contacts"), "balance", "in_default"
        )
        return fit_logit(counts_df, "in_default", ["balance"]).summary(spark)

    job = StreamJob(spark, output)
    model = LogitModel.from_summary(job.outputs.stage("default_model", fit_model))
    messages_df = deduplicate_messages(
        read_feed(job.outputs, tables, files_per_batch).select(
            "message_id", "id", "balance"
        )
    )
    read_scores = job.append(
        "message_scores", messages_df.withColumn("probability", model.probability())
    )
    job.run()
    return read_scores()
