"""Versioned tables bucketed by a join key, so joins on that key shuffle only the other side."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions import quoted
from riskloom.runtime import get_shuffle_partitions
from riskloom.sources.filesystem import StoragePath
from riskloom.sources.versioned import VersionedTable


class BucketedTable(VersionedTable):
    """A bucketed ``VersionedTable``. Each version is a plain Parquet folder suffixed with its bucket count.

    The first version uses the number of shuffle partitions as its bucket count, and later versions inherit it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to write one file per bucket. Not needed for rows read from this table."""
        return df.repartition(self._bucket_count(), self.key)

    def stage(self, df: DataFrame) -> str:
        num_buckets = self._bucket_count()
        folder = f"{self.new_folder()}-{num_buckets}"
        with self._catalog_name() as table_name:
            writer = (
                df.write.format("parquet")
                .bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(table_name, path=self._qualified(folder))
        return folder

    def read_folders(self, folders: list[str]) -> DataFrame:
        num_buckets = _parse_bucket_count(folders[0]) if len(folders) == 1 else None
        if not num_buckets:
            return super().read_folders(folders)
        bucket_spec = f"CLUSTERED BY ({quoted(self.key)}) INTO {num_buckets} BUCKETS"
        with self._catalog_name() as table_name:
            ddl = f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet {bucket_spec}"
            self.spark.sql(f"{ddl} LOCATION {{path}}", path=self._qualified(folders[0]))
            return self.spark.table(table_name)

    def _bucket_count(self) -> int:
        latest = self.latest()
        return (
            latest and _parse_bucket_count(latest.folder)
        ) or get_shuffle_partitions(self.spark)

    def _qualified(self, folder: str) -> str:
        return StoragePath(self.spark, self.location(folder)).qualified()

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. The table is external, so dropping it preserves its files.
        """
        table_name = f"bucketed_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_bucket_count(folder: str) -> int | None:
    _, _, suffix = folder.partition("-")
    return int(suffix) if suffix.isdigit() else None
