"""Incrementally maintain the product segment report as corrections move customers between segments.

Streaming aggregations do not support retractions, so each batch is upserted into a persisted customer table, and
every change record includes the row it replaces. The report is then updated with the delta between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, try_divide, when
from pyspark.sql.types import StructType

from riskloom.functions.ratios import percent, total
from riskloom.operators.encoding import encode_flags
from riskloom.operators.joins import Lookup, join_by_unique_key
from riskloom.operators.ordering import newest_per_key
from riskloom.plans.terms import MESSAGE_VERSION_COLUMNS, segment_name, segment_number
from riskloom.runtime import materialize
from riskloom.schemas import FLAG_COLUMNS
from riskloom.sources.batches import UpsertTable
from riskloom.sources.outputs import OutputStore
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.feed import deduplicate_messages, read_feed
from riskloom.streaming.sinks import BATCHES_PER_COMPACTION, StreamJob

_FACTS_TYPE = "struct<segment_no: int, balance: int, in_default: tinyint>"
_CUSTOMER_SCHEMA = f"id bigint, version struct<changed_at: timestamp_ntz, message_id: bigint>, facts {_FACTS_TYPE}, replaced {_FACTS_TYPE}"
_REPORT_SCHEMA = (
    "segment_no int, segment string, n bigint, mean_balance double, defaults bigint, default_pct double, "
    "n_balance bigint, total_balance bigint"
)


class SegmentStateStore:
    """Stores the latest record for each customer and the segment report. Applying a batch is idempotent."""

    def __init__(self, outputs: OutputStore):
        spark = outputs.spark
        customer_schema = StructType.fromDDL(_CUSTOMER_SCHEMA)
        self.customers = UpsertTable(
            spark, outputs.path("customers"), customer_schema, ["id"], _newest
        )
        self.report = VersionedTable(
            spark, outputs.path("product_risk"), StructType.fromDDL(_REPORT_SCHEMA)
        )

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        """Upsert a micro-batch with columns ``id``, ``version`` and ``facts``, and update the report."""
        changes = self.customers.changes
        if batch_id not in changes.names():
            changes.append(self._changes(messages), batch_id)
        latest = self.report.latest()
        if latest is None or latest.tag != batch_id:
            self.report.publish(self._report_after(changes.read(batch_id)), batch_id)
        self.customers.compact(BATCHES_PER_COMPACTION)

    def _changes(self, messages: DataFrame) -> DataFrame:
        incoming = materialize(_newest(messages))
        existing = self.customers.read(
            Lookup(incoming.select("id"), ["id"], stored=True)
        )
        existing = existing.select(
            "id", col("version").alias("held_version"), col("facts").alias("replaced")
        )
        is_newer = col("held_version").isNull() | (col("version") > col("held_version"))
        return (
            join_by_unique_key(incoming, existing, "id", "left")
            .filter(is_newer)
            .drop("held_version")
        )

    def _report_after(self, changes: DataFrame) -> DataFrame:
        additions = changes.select("facts.*", lit(1).alias("n"))
        retractions = changes.dropna(subset="replaced").select(
            "replaced.*", lit(-1).alias("n")
        )
        sign = col("n").cast("bigint")
        measures = {
            "n": sign,
            "defaults": sign * col("in_default"),
            "n_balance": when(col("balance").isNotNull(), sign),
            "total_balance": sign * col("balance"),
        }
        deltas = (
            additions.unionByName(retractions)
            .withColumns(measures)
            .select("segment_no", *measures)
        )
        return (
            deltas.unionByName(self.report.read().select(*deltas.columns))
            .groupBy("segment_no")
            .agg(*[total(name).alias(name) for name in measures])
            .filter(col("n") > 0)
            .withColumn("segment", segment_name())
            .withColumn("mean_balance", try_divide("total_balance", "n_balance"))
            .withColumn("default_pct", percent("defaults", "n"))
        )


def stream_product_risk(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute customer count, mean balance and default rate per product segment from each ID's latest message.

    Messages with a null customer ID are written to ``messages_without_id``.
    """
    job = StreamJob(spark, output)
    feed = read_feed(job.outputs, tables, files_per_batch)
    job.append(
        "messages_without_id", deduplicate_messages(feed.filter(col("id").isNull()))
    )

    messages = encode_flags(feed.filter(col("id").isNotNull()), FLAG_COLUMNS).select(
        "id",
        struct(*MESSAGE_VERSION_COLUMNS).alias("version"),
        struct(segment_number().alias("segment_no"), "balance", "in_default").alias(
            "facts"
        ),
    )
    state_store = SegmentStateStore(job.outputs)
    job.for_each_batch("product_risk", messages, state_store.apply)
    job.run()
    return state_store.report.read().drop("n_balance", "total_balance")


def _newest(rows: DataFrame) -> DataFrame:
    return newest_per_key(rows, ["id"], ["version"])
