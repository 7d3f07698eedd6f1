"""Streaming source for the contact feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from riskloom.operators.joins import Lookup
from riskloom.schemas import CONTACT_FEED_SCHEMA
from riskloom.sources.batches import BatchTable
from riskloom.sources.filesystem import StoragePath
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import get_table_location

# Sample fraction of new rows, and minimum count in that sample, to flag a message as a hot key (about 500 copies).
_FLOOD_SAMPLE, _FLOOD_SIGHTINGS = 0.01, 5
_HOT_MESSAGES_SCHEMA = (
    "message_id bigint, kept_copy struct<file_path: string, row_index: bigint>"
)
_ROW_LOCATION_EXPR = "struct(_metadata.file_path, _metadata.row_index)"


def read_feed(
    outputs: OutputStore, tables_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``contact_feed`` table in ``tables_dir`` as a stream for the job that writes to ``outputs``.

    Delivery is at-least-once. Use ``deduplicate_messages`` for exactly-once semantics.
    """
    spark = outputs.spark
    path = get_table_location(spark, tables_dir, "contact_feed")
    hot_messages = _find_hot_messages(
        BatchTable(
            spark,
            outputs.path("_progress/floods"),
            StructType.fromDDL(_HOT_MESSAGES_SCHEMA),
        ),
        path,
    )
    if StoragePath(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a single file.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(CONTACT_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(path)
    if hot_messages.isEmpty():
        return feed
    joined = Lookup(hot_messages, ["message_id"], stored=True).join(
        feed.withColumn("_copy", expr(_ROW_LOCATION_EXPR))
    )
    return joined.filter("kept_copy IS NULL OR kept_copy = _copy").select(*feed.columns)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``message_id``.

    A message can be redelivered at any time, so no watermark applies. The state store holds one ID per message
    and is partitioned by that ID.
    """
    return feed.dropDuplicates(["message_id"])


def _find_hot_messages(hot_table: BatchTable, path: str) -> DataFrame:
    """Record and return heavily duplicated messages, each with the location of the one copy to keep.

    Streaming deduplication shuffles every copy of a message to the same task, so a producer stuck in a loop would
    cause severe skew. This table lets the reader drop the extra copies before the shuffle. Each run scans only
    files newer than those already scanned, and the copy selected for a message never changes. A missed hot key
    affects performance but not results.
    """
    spark = hot_table.log.spark
    last_scanned_ms = int(max(hot_table.names(), key=int, default=0))
    files = spark.read.format("binaryFile").load(path)
    latest_modified_ms = (
        files.select(unix_millis(F.max("modificationTime"))).first()[0] or 0
    )
    if latest_modified_ms > last_scanned_ms:
        is_new = col("_metadata.file_modification_time") > timestamp_millis(
            lit(last_scanned_ms)
        )
        new_rows = spark.read.schema(CONTACT_FEED_SCHEMA).parquet(path).filter(is_new)
        copies = new_rows.selectExpr("message_id", f"{_ROW_LOCATION_EXPR} AS copy")
        grouped_sample = copies.sample(_FLOOD_SAMPLE, seed=0).groupBy("message_id")
        sample_counts = grouped_sample.agg(
            count("*").alias("n"), F.min("copy").alias("kept_copy")
        )
        hot_messages = sample_counts.filter(col("n") >= _FLOOD_SIGHTINGS).drop("n")
        hot_table.append(
            hot_messages.join(hot_table.read(), "message_id", "left_anti"),
            str(latest_modified_ms),
        )
    return hot_table.read()
