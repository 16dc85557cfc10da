"""Minimal file operations for committing output on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, mounted storage or local disk. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(name))
        )

    def entry_count(self, name: str) -> int:
        """Return the number of entries in a subdirectory, or 1 for a file."""
        return len(self._fs.listStatus(self._resolve(name)))

    def size_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        if not self._fs.delete(self._resolve(name), True):
            raise OSError(f"Could not remove {self.path}/{name}")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, unless it already exists."""
        if not self.exists(name):
            self.write_text(staging_name := f"_{uuid.uuid4().hex}", text)
            self.promote(staging_name, name)

    def promote(self, staging_name: str, target_name: str) -> None:
        """Commit staged output with an atomic rename. The target must not exist."""
        target = self._resolve(target_name)
        if self._fs.exists(target):
            raise FileExistsError(
                f"{self.path}/{target_name} was committed by another writer"
            )
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(staging_name), target):
            raise OSError(f"Could not commit {self.path}/{target_name}")
