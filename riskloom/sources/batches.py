"""Append and upsert tables built from named batches, each committed atomically and idempotently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.joins import Lookup, BloomFilter
from riskloom.runtime import store
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.filesystem import StoragePath
from riskloom.sources.versioned import TableVersion, VersionedTable

Resolver = Callable[[DataFrame], DataFrame]


class BatchTable:
    """An append-only table of named batches. Appending a batch with an existing name is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.log = VersionedTable(spark, path, schema)

    def names(self) -> list[str]:
        """Return the batch names in commit order."""
        return [version.tag for version in self.log.versions()]

    def read(self, name: str | None = None) -> DataFrame:
        """Read the named batch, or all batches if no name is given."""
        return self.log.read_folders(
            [v.folder for v in self.log.versions() if name in (None, v.tag)]
        )

    def append(self, df: DataFrame, name: str) -> bool:
        """Append a batch unless its name already exists, and return whether it was written."""
        is_new = name not in self.names()
        if is_new:
            self.log.publish(df, name)
        return is_new

    def append_each(
        self, df: DataFrame, date_col: str, batch_names: Mapping[date, str]
    ) -> None:
        """Append one batch per value of ``date_col``, in date order, named according to ``batch_names``.

        Only dates with a new batch name are read. The batches are written in one pass, then committed individually.
        """
        committed_names = set(self.names())
        dates = [
            batch_date
            for batch_date, name in batch_names.items()
            if name not in committed_names
        ]
        if not dates:
            return
        folder = self.log.new_folder()
        new_df = df.filter(col(date_col).isin(dates)).withColumn("batch", col(date_col))
        new_df.select("batch", *self.log.schema.names).write.partitionBy(
            "batch"
        ).parquet(self.log.location(folder))
        for entry in StoragePath(self.log.spark, self.log.location(folder)).names():
            if entry.startswith("batch="):
                self.log.commit(
                    f"{folder}/{entry}",
                    batch_names[date.fromisoformat(entry.removeprefix("batch="))],
                )


def daily_batch_names(df: DataFrame, date_col: str, key: str) -> dict[date, str]:
    """Map each date to a date-prefixed batch name that changes whenever rows are added for that date."""
    key_checksum = F.sum(xxhash64(key).cast("decimal(38,0)"))
    daily_stats = df.groupBy(date_col).agg(F.count("*"), key_checksum).collect()
    return {
        day: f"{day}_{row_count}_{int(hash_sum) % 2**64:016x}"
        for day, row_count, hash_sum in daily_stats
    }


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus later change batches, so upserts write only changed rows.

    ``resolver`` deduplicates any combination of snapshot rows and changes to one row per ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        resolver: Resolver,
    ):
        self.snapshots = VersionedTable(spark, path, schema)
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._key, self._resolve = key, resolver

    def start_from(self, df: DataFrame) -> None:
        """Publish ``df`` as the initial snapshot, unless a snapshot already exists."""
        if self.snapshots.latest() is None:
            self.snapshots.publish(df, tag="0")

    def read(self, keys: Lookup | None = None) -> DataFrame:
        """Read the current state of the table, optionally filtered to the given keys."""
        return self._read(*self._state(), keys)

    def compact(self, min_batches: int = 1) -> None:
        """Merge the changes into a new snapshot if at least ``min_batches`` batches are pending."""
        snapshot, pending = self._state()
        if len(pending) >= min_batches:
            self.snapshots.publish(
                self._read(snapshot, pending), tag=str(pending[-1].number)
            )

    def _state(self) -> tuple[list[TableVersion], list[TableVersion]]:
        """Return the latest snapshot, if any, and pending batches. A snapshot's tag is its last merged batch number."""
        snapshot = self.snapshots.versions()[-1:]
        last_compacted = int(snapshot[0].tag) if snapshot else 0
        return snapshot, [
            batch
            for batch in self.changes.log.versions()
            if batch.number > last_compacted
        ]

    def _read(
        self,
        snapshot: list[TableVersion],
        pending: list[TableVersion],
        keys: Lookup | None = None,
    ) -> DataFrame:
        snapshot_df = self.snapshots.read_folders(
            [version.folder for version in snapshot]
        )
        if not pending:
            return keys.join(snapshot_df, "left_semi") if keys else snapshot_df
        changes_df = self.changes.log.read_folders([batch.folder for batch in pending])
        if keys:
            return self._resolve(
                keys.join(snapshot_df.unionByName(changes_df), "left_semi")
            )
        return (
            self._merged(snapshot_df, changes_df)
            if snapshot
            else self._resolve(changes_df)
        )

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = Lookup(changes_df.select(*self._key).distinct(), self._key)
        return changed_keys.rework(
            snapshot_df,
            lambda matched_df: self._resolve(matched_df.unionByName(changes_df)),
        )


class CountedUpsertTable(UpsertTable):
    """An ``UpsertTable`` of running totals. Keys are unique per batch, and ``count`` increases with each update.

    Only a change with a count above 1 can replace an existing row, so other keys are read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        resolver: Resolver,
        count: str,
    ):
        super().__init__(spark, path, schema, key, resolver)
        self._count = count

    def _read(
        self,
        snapshot: list[TableVersion],
        pending: list[TableVersion],
        keys: Lookup | None = None,
    ) -> DataFrame:
        if keys or not pending:
            return super()._read(snapshot, pending, keys)
        changes_df = self.changes.log.read_folders([batch.folder for batch in pending])
        if not snapshot and len(pending) == 1:
            return changes_df
        combined_df = self.snapshots.read_folders(
            [version.folder for version in snapshot]
        ).unionByName(changes_df)
        updated_keys = BloomFilter(changes_df.filter(col(self._count) > 1), self._key)
        return updated_keys.unlisted(combined_df).unionByName(
            self._resolve(updated_keys.likely(combined_df))
        )


class BucketedUpsertTable(UpsertTable):
    """An ``UpsertTable`` bucketed by one non-null key. Unchanged rows are never shuffled, at any change volume."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        resolver: Resolver,
    ):
        super().__init__(spark, path, schema, [key], resolver)
        self.snapshots = BucketedTable(spark, path, schema, key)

    def start_from(self, df: DataFrame) -> None:
        super().start_from(self.snapshots.in_buckets(df))

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_changes_df = store(self._resolve(changes_df))
        changed_keys = latest_changes_df.select(*self._key).hint("merge")
        affected_df = snapshot_df.join(
            changed_keys, self._key, "left_semi"
        ).unionByName(latest_changes_df)
        return snapshot_df.join(changed_keys, self._key, "left_anti").unionByName(
            self._resolve(self.snapshots.in_buckets(affected_df))
        )
