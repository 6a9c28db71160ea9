"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def url(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def url_path(self) -> str:
        """Return the absolute, percent-encoded path, as it appears in URLs reported by Spark."""
        return self._files.makeQualified(self._path).toUri().getRawPath()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)


class TemporaryFolder(Location):
    """A uniquely named temporary folder. Cleanup only deletes the folder this object created.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
