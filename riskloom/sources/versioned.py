"""Versioned tables with atomic commits.

Each version is written to a new folder under ``data`` and becomes visible once an empty marker file under
``_published`` references that folder. A job that fails before committing exposes no partial data. Folders are
never renamed, so commits are also atomic on object stores. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from riskloom.operators.frames import literal_rows
from riskloom.sources.filesystem import StoragePath


class VersionNotFoundError(LookupError):
    """Raised when the requested table version does not exist."""


@dataclass(frozen=True)
class TableVersion:
    """A committed version: its sequence number, writer-supplied tag, and folder relative to the table path."""

    number: int
    tag: str
    folder: str


@dataclass(frozen=True)
class AuditResult:
    """The number of rows in a candidate version that violate each data quality rule."""

    violations: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, rules: Mapping[str, Column]) -> AuditResult:
        """Evaluate all rules in one scan. A null result counts as a violation."""
        violation_counts = [
            count_if(~rule.eqNullSafe(True)).alias(name) for name, rule in rules.items()
        ]
        return cls(df.agg(*violation_counts).first().asDict())

    @property
    def passed(self) -> bool:
        return not any(self.violations.values())


class VersionedTable:
    """A Parquet table with version history. If ``schema`` is given, it reads as empty before the first commit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[TableVersion]:
        """Return all published versions, oldest first."""
        markers = [
            name.split(",")
            for name in StoragePath(self.spark, f"{self.path}/_published").names()
        ]
        return [
            TableVersion(int(number), unquote(tag), unquote(folder))
            for number, tag, folder in markers
        ]

    def latest(self) -> TableVersion | None:
        """Return the latest published version, if any."""
        versions = self.versions()
        return versions[-1] if versions else None

    def location(self, folder: str | None = None) -> str:
        """Return the full path of a data folder, defaulting to that of the latest version."""
        if folder is None:
            latest = self.latest()
            if latest is None:
                raise VersionNotFoundError(f"Nothing has been published at {self.path}")
            folder = latest.folder
        return f"{self.path}/{folder}"

    def read(self) -> DataFrame:
        """Read the latest version. The DataFrame stays pinned to it even after newer versions are published."""
        latest = self.latest()
        return self.read_folders([latest.folder] if latest else [])

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given data folders into a single DataFrame."""
        if not folders:
            if self.schema is None:
                raise VersionNotFoundError(f"Nothing has been published at {self.path}")
            return literal_rows(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*map(self.location, folders))

    def new_folder(self) -> str:
        """Generate a unique data folder name, relative to the table path."""
        return f"data/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder without committing it, and return the folder."""
        folder = self.new_folder()
        df.write.parquet(self.location(folder))
        return folder

    def commit(self, folder: str, tag: str = "") -> None:
        """Commit a fully written folder as the latest version."""
        latest = self.latest()
        marker = f"{latest.number + 1 if latest else 1:010d},{quote(tag, safe='')},{quote(folder, safe='')}"
        StoragePath(self.spark, f"{self.path}/_published/{marker}").touch()

    def publish(self, df: DataFrame, tag: str = "") -> None:
        """Stage and commit ``df`` as the latest version."""
        self.commit(self.stage(df), tag)

    def publish_if_sound(
        self, df: DataFrame, rules: Mapping[str, Column]
    ) -> AuditResult:
        """Publish ``df`` only if every row passes all data quality rules.

        Nothing is written if the initial audit fails. Otherwise, the staged files are audited again before the commit.
        """
        audit = AuditResult.of(df, rules)
        if audit.passed:
            folder = self.stage(df)
            audit = AuditResult.of(self.read_folders([folder]), rules)
            if audit.passed:
                self.commit(folder)
        return audit

    def roll_back(self, version_number: int) -> None:
        """Recommit an earlier version as the latest, without copying its data."""
        versions_by_number = {version.number: version for version in self.versions()}
        if version_number not in versions_by_number:
            raise VersionNotFoundError(f"{self.path} has no version {version_number}")
        self.commit(
            versions_by_number[version_number].folder,
            versions_by_number[version_number].tag,
        )
