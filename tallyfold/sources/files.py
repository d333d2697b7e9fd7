"""File operations for publishing tables, on any file system that Spark can write to."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def plain_path(uri: str) -> str:
    """Normalize a file URI, which Spark formats in several ways, to match `HadoopFileSystem.absolute`."""
    return unquote(uri).replace(":///", ":/", 1)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return `path` fully qualified with its scheme, so it is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._listing(directory)]

    def last_name(self, directory: str) -> str | None:
        """Return the entry name that sorts last in a directory, without fetching the others from the JVM."""
        statuses = self._listing(directory)
        return statuses[-1].getPath().getName() if len(statuses) else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_head(self, path: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename `source` to `target` unless `target` exists, and return whether the rename succeeded."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        return not self._system.exists(destination) and self._system.rename(
            self._path(source), destination
        )

    def _listing(self, directory: str):
        return (
            self._system.globStatus(self._path(f"{without_wildcards(directory)}/*"))
            or []
        )
