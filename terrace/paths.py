"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def count(self) -> int:
        """Count the directory's entries without the per-entry JVM calls of :meth:`names`."""
        return len(self._entries())

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, failing if one exists."""
        self._system.create(self._path, False).close()

    def _entries(self) -> Sequence:
        return self._system.listStatus(self._path) if self.exists() else []


class ManagedPath(StoragePath):
    """A file or directory created by this run. Only managed paths can be deleted.

    When used as a context manager, the path is deleted on exit.
    """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete this path."""
        self._system.delete(self._path, True)


class TempDirectory(ManagedPath):
    """A temporary directory with a random name suffix."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.token = uuid.uuid4().hex[:12]
        self.path = f"{parent}/{label}-{self.token}"
        self._spark = spark
        super().__init__(spark, self.path)

    def move(self, name: str, path: str) -> ManagedPath:
        """Move a file from this directory to ``path``, which must not already exist."""
        source = StoragePath(self._spark, f"{self.path}/{name}")
        target = ManagedPath(self._spark, path)
        if target.exists() or not self._system.rename(source._path, target._path):
            raise OSError(f"cannot move {name} to {path}")
        return target


class ManagedCheckpoint(ManagedPath):
    """The directory of a new reliable checkpoint of ``df``. ``rows`` holds the checkpointed DataFrame."""

    def __init__(self, df: DataFrame):
        self.rows = df.checkpoint()
        super().__init__(
            df.sparkSession,
            self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
