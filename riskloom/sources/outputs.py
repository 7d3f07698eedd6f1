"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.frames import literal_rows
from riskloom.runtime import run_concurrently, new_scratch_dir
from riskloom.sources.csv_export import export_csv, read_export
from riskloom.sources.filesystem import StoragePath
from riskloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Outputs are passed as callables because building a DataFrame may itself trigger Spark jobs.
OutputBuilders = Mapping[str, Callable[[], DataFrame]]


class OutputConflictError(FileExistsError):
    """Raised when an output folder belongs to a run with different settings."""


class OutputStore:
    """Named job outputs, each stored as a ``VersionedTable``. Names ending in ``.csv`` are exported as CSV.

    If no ``folder`` is given, a scratch folder on the cluster's shared storage is used. Reruns publish new
    versions unless ``resume`` is set, in which case existing outputs are skipped without being built.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, *, resume: bool = False
    ):
        self.spark, self.resume = spark, resume
        self.folder = (folder or new_scratch_dir(spark, "outputs")).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def reserve_for(self, settings: str) -> None:
        """Record the settings the outputs depend on, and raise if a previous run used different ones."""
        saved_settings = StoragePath(self.spark, self.path("_settings")).names()
        if not saved_settings:
            StoragePath(self.spark, self.path(f"_settings/{settings}")).touch()
        elif saved_settings != [settings]:
            raise OutputConflictError(
                f"{self.folder} holds a run with {saved_settings[0]}, not {settings}"
            )

    def path(self, name: str) -> str:
        """Return the storage path of an output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Return the versioned table backing an output."""
        return VersionedTable(self.spark, self.path(name), self._schemas.get(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an output."""
        if name.endswith(".csv"):
            return read_export(self.spark, self.path(name), self._schemas.get(name))
        return self.table(name).read()

    def contents(self) -> DataFrame:
        """Return one row per published output, with its row and column counts."""

        def get_output_stats(name: str) -> tuple[str, int, int]:
            df = self.read(name)
            return name, df.count(), len(df.columns)

        names = [
            name
            for name in StoragePath(self.spark, self.folder).names()
            if self.table(name).latest()
        ]
        stats = run_concurrently(
            self.spark, [partial(get_output_stats, name) for name in names]
        )
        return literal_rows(
            self.spark, stats, "result string, n_rows bigint, n_columns int"
        )

    def publish(self, *output_groups: OutputBuilders) -> OutputStore:
        """Build and publish outputs concurrently. An output named in several groups is built once.

        Outputs in a group often block on the same model or aggregation, so groups are scheduled round-robin.
        """
        interleaved = chain.from_iterable(
            zip_longest(*[group.items() for group in output_groups])
        )
        builders = dict(filter(None, interleaved))
        run_concurrently(
            self.spark,
            [
                partial(self._publish, name, builder)
                for name, builder in builders.items()
            ],
        )
        return self

    def stage(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Publish one output and read it back for use in downstream steps."""
        self._publish(name, builder)
        return self.read(name)

    def _publish(self, name: str, builder: Callable[[], DataFrame]) -> None:
        if self.resume and self.table(name).latest():
            log.info("Keeping %s from an earlier run", self.path(name))
            return
        df = builder()
        self._schemas[name] = df.schema
        if name.endswith(".csv"):
            export_csv(df, self.path(name))
        else:
            self.table(name).publish(df)
        log.info("Published %s", self.path(name))
