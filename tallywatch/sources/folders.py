"""File and directory operations that DataFrame readers and writers lack, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system containing ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """List the names of a directory's non-hidden entries, or return an empty list if it does not exist."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else []
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        ]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def make(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        """Write a small file to ``path``, which must not already exist."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, destination: str) -> None:
        """Move a directory to ``destination``, which must not already exist."""
        destination_path = self._path(destination)
        self._system.mkdirs(destination_path.getParent())
        if not self._system.rename(self._path(source), destination_path):
            raise OSError(f"could not move {source} to {destination}")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a new temporary subdirectory and delete only that subdirectory on exit."""
        temp_dir = f"{self._location}/temporary-{uuid.uuid4().hex}"
        self.make(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
