"""Incremental upserts of weekly deliveries into the contacts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from riskloom.operators.encoding import encode_flags
from riskloom.operators.ordering import newest_per_key
from riskloom.plans.terms import MESSAGE_VERSION_COLUMNS
from riskloom.schemas import CONTACT_FEED_SCHEMA, CONTACTS_SCHEMA, FLAG_COLUMNS
from riskloom.sources.batches import BatchTable, BucketedUpsertTable, daily_batch_names
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table

_STORED_SCHEMA = StructType(
    [
        *CONTACTS_SCHEMA,
        *[CONTACT_FEED_SCHEMA[name] for name in MESSAGE_VERSION_COLUMNS],
        StructField("known_at_start", BooleanType()),
    ]
)


class MergedContacts:
    """Persisted table of the latest record per id, with a delivery change log and a quarantine table."""

    def __init__(self, outputs: OutputStore):
        self._table = BucketedUpsertTable(
            outputs.spark,
            outputs.path("contacts"),
            _STORED_SCHEMA,
            "id",
            _get_latest_versions,
        )
        self._set_aside = BatchTable(
            outputs.spark, outputs.path("messages_without_id"), CONTACT_FEED_SCHEMA
        )

    def start_from(self, contacts: DataFrame) -> None:
        """Write the clean table as the initial snapshot if none exists. Any feed message supersedes its rows."""
        null_version_cols = {
            name: lit(None).cast(CONTACT_FEED_SCHEMA[name].dataType)
            for name in MESSAGE_VERSION_COLUMNS
        }
        self._table.start_from(
            contacts.withColumns({**null_version_cols, "known_at_start": lit(True)})
        )

    def apply(self, feed: DataFrame) -> None:
        """Apply deliveries that are new or have additional messages, in date order, committing each atomically.

        Applying a message is idempotent. Messages with a null merge key (``id``) are quarantined.
        """
        batch_names = daily_batch_names(feed, "delivered_on", "message_id")
        self._set_aside.append_each(
            feed.filter(col("id").isNull()).distinct(), "delivered_on", batch_names
        )
        messages = encode_flags(feed, FLAG_COLUMNS).withColumn(
            "known_at_start", lit(False)
        )
        self._table.changes.append_each(messages, "delivered_on", batch_names)

    def applied_deliveries(self) -> list[str]:
        """Return the dates of the committed deliveries, in the order they were first applied."""
        return list(
            dict.fromkeys(
                name.partition("_")[0] for name in self._table.changes.names()
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct messages quarantined for a null id."""
        return self._set_aside.read().distinct()

    def compact(self, min_deliveries: int = 1) -> None:
        """Merge all deliveries applied since the last compaction in a single rewrite, so reads are a plain scan."""
        self._table.compact(min_deliveries)

    def read(self) -> DataFrame:
        """Return each contact with its merge ``action`` and source ``message_id``."""
        change_type = when(col("known_at_start"), "updated").otherwise("inserted")
        action = (
            when(col("message_id").isNull(), "kept")
            .otherwise(change_type)
            .alias("action")
        )
        return self._table.read().select(*CONTACTS_SCHEMA.names, action, "message_id")


def merge_deliveries(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    rewrite_after: int = 1,
) -> DataFrame:
    """Upsert the weekly deliveries into a copy of the clean table, keeping the latest version of each id.

    A late-arriving message never overwrites a newer one. A rerun with the same ``output`` resumes with deliveries
    that are unapplied or were incomplete. The copy is published as ``contacts``, so every report can read it.
    It is compacted once ``rewrite_after`` deliveries are pending; the returned DataFrame always includes them all.
    """
    merged = MergedContacts(OutputStore(spark, output))
    merged.start_from(read_table(spark, tables, "contacts"))
    merged.apply(read_table(spark, tables, "contact_feed"))
    merged.compact(rewrite_after)
    return merged.read()


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    rows_with_id = rows.filter(col("id").isNotNull())
    return newest_per_key(
        rows_with_id,
        ["id"],
        MESSAGE_VERSION_COLUMNS,
        also={"known_at_start": bool_or("known_at_start")},
    )
