"""Directory operations on any Hadoop file system: HDFS, an object store or a local disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory path with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know the default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory, failing if the file already exists."""
        self._file_system.create((self / name)._hadoop_path, False).close()

    def move_to(self, target: Self) -> None:
        """Move the directory to another path on the same file system."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.create()
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Self]:
        """Yield a new subdirectory and delete only that subdirectory on exit."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)
