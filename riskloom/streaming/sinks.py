"""Streaming table sinks with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.ordering import newest_per_key
from riskloom.runtime import is_local
from riskloom.sources.batches import CountedUpsertTable
from riskloom.sources.outputs import OutputStore
from riskloom.sources.versioned import VersionedTable

# Compact a change table once per this many batches to bound how much a reader has to merge.
BATCHES_PER_COMPACTION = 16

# State grows with the feed, so it is kept in RocksDB on disk, and each batch checkpoints only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()

Reader = Callable[[], DataFrame]


class StreamJob:
    """A group of streaming queries that write their named tables and checkpoints to one ``output`` directory.

    Register the sinks, call ``run``, then read each table with the function that its sink returned.
    """

    def __init__(self, spark: SparkSession, output: str | None):
        self.outputs = OutputStore(spark, output, resume=True)
        self._spark = spark
        self._writers: dict[str, DataStreamWriter] = {}

    def append(self, name: str, df: DataFrame) -> Reader:
        """Append the stream's rows to a Parquet table."""
        path = self.outputs.path(name)
        self._writers[name] = df.writeStream.format("parquet").option("path", path)
        return lambda: self._spark.read.schema(df.schema).parquet(path)

    def replace(self, name: str, df: DataFrame) -> Reader:
        """Publish a small aggregate as a new table version after every batch."""
        table = VersionedTable(self._spark, self.outputs.path(name), df.schema)
        self.for_each_batch(name, df, table.publish, "complete")
        return table.read

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], version: str
    ) -> Reader:
        """Upsert the rows of a large aggregate that each batch changes. ``version`` names the group row count column."""
        get_latest = partial(newest_per_key, key=key, version=[version])
        table = CountedUpsertTable(
            self._spark,
            self.outputs.path(name),
            df.schema,
            key,
            get_latest,
            count=version,
        )

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            if not table.changes.append(batch_df, batch_id):
                # A replayed batch must still be evaluated, or the state store would miss its updates.
                batch_df.write.format("noop").mode("append").save()
            table.compact(BATCHES_PER_COMPACTION)

        self.for_each_batch(name, df, write_batch, "update")
        return table.read

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        writer = df.writeStream.outputMode(mode)
        self._writers[name] = writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, str(batch_id))
        )

    def run(self) -> None:
        """Run all queries concurrently until the currently available input is processed."""
        with ExitStack() as stack:
            queries = []
            with _apply_state_settings(self._spark):
                for name, writer in self._writers.items():
                    checkpoint_path = self.outputs.path(f"_progress/{name}")
                    queries.append(
                        writer.trigger(availableNow=True).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
                    stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` unset in the session. A query keeps the settings it starts with."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Every shuffle partition opens its own state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock, ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
