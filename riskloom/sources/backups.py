"""Write-once table backups with checksum verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from riskloom.sources.versioned import VersionedTable


class BackupExistsError(FileExistsError):
    """Raised when the destination already contains a backup."""


class BackupMismatchError(RuntimeError):
    """Raised when a backup's checksum does not match its source."""


def checksum(df: DataFrame) -> str:
    """Return a checksum of the schema and rows that ignores row order but is sensitive to duplicates."""
    return _digest(df, df.agg(*_checksum_aggs(df)).first())


def back_up(df: DataFrame, backup: VersionedTable) -> None:
    """Back up ``df`` to a new table, committing only after the copy has been read back and verified.

    The source is scanned once: its checksum is computed from metrics observed during the write.
    """
    if backup.latest() is not None:
        raise BackupExistsError(f"{backup.path} already holds a backup")
    observation = Observation()
    folder = backup.stage(df.observe(observation, *_checksum_aggs(df)))
    expected_checksum = _digest(df, observation.get.values())
    if checksum(backup.read_folders([folder])) != expected_checksum:
        raise BackupMismatchError(
            f"The copy in {backup.location(folder)} differs from its source"
        )
    backup.commit(folder, tag=expected_checksum)


def back_up_once(df: DataFrame, backup: VersionedTable) -> DataFrame:
    """Return the backup of ``df``, creating it if needed. Raise if an existing backup has a different checksum."""
    existing = backup.latest()
    if existing is None:
        back_up(df, backup)
    elif existing.tag != checksum(df):
        raise BackupExistsError(f"{backup.path} holds the backup of different rows")
    return backup.read()


def restore(table: VersionedTable, backup: VersionedTable) -> None:
    """Publish the backup as the table's next version, leaving the backup unchanged."""
    table.publish(backup.read(), tag="restored")


def _checksum_aggs(df: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so null indicators are needed to detect a value shifting into an adjacent null column.
    row_hash = xxhash64(*df.columns, *[isnull(name) for name in df.columns])
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("hash_sum"),
    ]


def _digest(df: DataFrame, agg_values: Iterable) -> str:
    return hashlib.sha256(repr([*df.dtypes, *agg_values]).encode()).hexdigest()
