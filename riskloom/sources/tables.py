"""Discover and load tables by name."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import quoted
from riskloom.operators.frames import literal_rows
from riskloom.runtime import run_concurrently
from riskloom.schemas import TABLE_SCHEMAS, enforce_schema
from riskloom.sources.filesystem import StoragePath
from riskloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
_VIEW_SUFFIX = ".view"


class TableLoadError(RuntimeError):
    """Raised when a source is unreachable or one of its tables cannot be read."""


class TableSource(Protocol):
    """Interface for a data source that provides named tables."""

    def names(self) -> list[str]:
        """Return the table names. Views can be loaded but are not listed."""

    def load(self, name: str) -> DataFrame:
        """Load a table or view with its stored schema."""


# Jobs accept either a source or the path to a folder of tables.
TableSourceLike = TableSource | str | os.PathLike


@dataclass(frozen=True)
class FolderSource:
    """A folder of ``<name>.parquet`` files or folders, or of tables and views published by this library's jobs."""

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        entries = StoragePath(self.spark, self.path).names()
        tables = [
            entry
            for entry in entries
            if entry.endswith(".parquet") or self._versioned(entry).latest()
        ]
        return sorted(
            {
                entry.removesuffix(".parquet")
                for entry in tables
                if not entry.endswith(_VIEW_SUFFIX)
            }
        )

    def location(self, name: str) -> str:
        """Return the path to a table's Parquet files."""
        table = self._versioned(name)
        latest = table.latest()
        if latest:
            return table.location(latest.folder)
        if not StoragePath(self.spark, f"{table.path}.parquet").exists():
            raise TableLoadError(f"There is no table {name} in {self.path}")
        return f"{table.path}.parquet"

    def load(self, name: str) -> DataFrame:
        view_definitions = self._versioned(name + _VIEW_SUFFIX)
        if not view_definitions.latest():
            return self.spark.read.parquet(self.location(name))
        view = view_definitions.read().first()
        source = (
            CatalogSource(self.spark, view.database)
            if view.database
            else FolderSource(self.spark, view.folder)
        )
        return source.load(view.table).selectExpr(*view.columns)

    def store_view(
        self,
        name: str,
        select_exprs: Sequence[str],
        tables: TableSourceLike,
        table_name: str,
    ) -> None:
        """Save a non-materialized view that selects SQL expressions from a catalog or folder table.

        Any process can load the view from this folder. It resolves to the table's latest version at load time.
        """
        source = as_source(self.spark, tables)
        if not isinstance(source, (FolderSource, CatalogSource)):
            raise TableLoadError(
                f"A stored view needs {table_name} in a folder or a catalog"
            )
        # Analyze the expressions first so an invalid view cannot replace a valid one.
        source.load(table_name).selectExpr(*select_exprs)
        database = source.database if isinstance(source, CatalogSource) else None
        folder = None if database else StoragePath(self.spark, source.path).qualified()
        schema = "database string, folder string, table string, columns array<string>"
        definition_df = literal_rows(
            self.spark, [(database, folder, table_name, select_exprs)], schema
        )
        self._versioned(name + _VIEW_SUFFIX).publish(definition_df)

    def _versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path.rstrip('/')}/{name}")


@dataclass(frozen=True)
class CatalogSource:
    """A database in Spark's catalog."""

    spark: SparkSession
    database: str

    def names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        views = self.spark.sql(f"SHOW VIEWS IN {quoted(self.database)}").collect()
        persistent_names = {row.tableName for row in tables if not row.isTemporary}
        return sorted(
            persistent_names - {row.viewName for row in views if not row.isTemporary}
        )

    def load(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def create(self, location: str) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {{path}}",
            path=location,
        )

    def store_view(
        self, name: str, select_exprs: Sequence[str], table_name: str
    ) -> None:
        """Create or replace a view that selects SQL expressions from a table in this database."""
        query = f"SELECT {', '.join(select_exprs)} FROM {self.qualified(table_name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table."""
        return f"{quoted(self.database)}.{quoted(name)}"


def get_error_message(error: Exception) -> str:
    """Return the first line of the error message, omitting Spark's stack trace or query plan."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def as_source(spark: SparkSession, tables: TableSourceLike) -> TableSource:
    """Wrap a path in a ``FolderSource``, or return an existing source unchanged."""
    return (
        FolderSource(spark, os.fspath(tables))
        if isinstance(tables, (str, os.PathLike))
        else tables
    )


def read_table(
    spark: SparkSession, tables: TableSourceLike, name: str, *, exact: bool = False
) -> DataFrame:
    """Load one of the bank's tables and enforce its declared schema; see ``schemas.enforce_schema``."""
    return enforce_schema(
        as_source(spark, tables).load(name), TABLE_SCHEMAS[name], exact=exact
    )


def get_table_location(spark: SparkSession, tables: TableSourceLike, name: str) -> str:
    """Return the path to a table's Parquet files, for jobs that need direct file access."""
    source = as_source(spark, tables)
    if not isinstance(source, FolderSource):
        raise TableLoadError(f"This job needs {name} as files in a folder")
    return source.location(name)


@dataclass
class LoadedTables:
    """Successfully loaded ``tables`` and the error messages for any ``failures``, keyed by table name."""

    spark: SparkSession
    tables: dict[str, DataFrame] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def report(self) -> DataFrame:
        """Return one row per table, with its row and column counts or its load error."""
        rows = [
            (name, True, self.sizes[name], len(df.columns), None)
            for name, df in self.tables.items()
        ]
        rows += [
            (name, False, None, None, reason) for name, reason in self.failures.items()
        ]
        schema = "table_name string, loaded boolean, n_rows bigint, n_columns int, failure string"
        return literal_rows(self.spark, sorted(rows), schema)


def load_all_tables(
    spark: SparkSession, source: TableSource, also: Iterable[str] = ()
) -> LoadedTables:
    """Load and count every table in ``source`` plus the views in ``also``, recording failures instead of raising."""
    loaded = LoadedTables(spark)

    def try_load_table(name: str) -> None:
        try:
            df = source.load(name)
            loaded.sizes[name], loaded.tables[name] = df.count(), df
        except (TableLoadError, *SPARK_ERRORS) as error:
            loaded.failures[name] = get_error_message(error)
            log.warning("Could not load %s: %s", name, loaded.failures[name])

    run_concurrently(
        spark, [partial(try_load_table, name) for name in {*source.names(), *also}]
    )
    return loaded
