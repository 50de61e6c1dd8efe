"""Minimal file operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for HDFS, object stores and the like."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """List the file and subdirectory names in sorted order, without recursing."""
        entries = self._fs.listStatus(self._path) if self.is_folder() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names` matching a glob, without fetching the rest from the JVM."""
        matches = self._fs.globStatus(self._to_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._fs.create(self._to_path(self._path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise `FileExistsError` rather than overwrite one."""
        self.write_text(temp_name := f".{name}.{uuid4().hex}", text)
        temp_path, target_path = (
            self._to_path(self._path, filename) for filename in (temp_name, name)
        )
        try:
            created = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            created = False
        if not created:
            raise FileExistsError(f"{self.path}/{name}")


class UniqueFolder(Folder):
    """A uniquely named directory. This is the only kind of `Folder` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application ends. It must already exist."""
        self._fs.deleteOnExit(self._path)
