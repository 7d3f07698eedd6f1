"""File operations not covered by Spark's readers and writers, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder in a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file, failing if it exists. It has no content, so readers cannot see a partial write."""
        self._store.create(self._path, False).close()

    def new_scratch_folder(self) -> str:
        """Create a unique temporary subfolder and return its path. It is deleted when the application exits."""
        folder = self._new_path(self._path, f"scratch-{uuid.uuid4().hex}")
        self._store.mkdirs(folder)
        self._store.deleteOnExit(folder)
        return folder.toString()
