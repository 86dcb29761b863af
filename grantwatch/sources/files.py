"""File operations that the DataFrame API lacks, for any file system supported by Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def total_bytes(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def ends_with(self, path: str, suffix: bytes) -> bool:
        """Return whether a file is longer than ``suffix`` and ends with it."""
        offset = self._system.getFileStatus(self._path(path)).getLen() - len(suffix)
        if offset <= 0:
            return False
        stream = self._system.open(self._path(path))
        try:
            stream.seek(offset)
            return bytes(self._streams.toByteArray(stream)) == suffix
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        directory, filename = path.rsplit("/", 1)
        temp_path = self._path(f"{directory}/_{filename}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(directory))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new temporary directory under ``parent`` and delete it on exit. No other path is deleted."""
        temp_dir = f"{parent}/scope-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
