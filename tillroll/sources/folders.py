"""Hadoop file system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        apache = self._spark._jvm.org.apache
        if not statuses:
            return []
        # Serialise the paths as {path,path} in the JVM to fetch them in one Py4J call instead of three per path.
        paths_str = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return sorted(
            f",{paths_str[1:-1]}".split(
                f",{statuses[0].getPath().getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._file_system.createNewFile((self / name)._hadoop_path)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def new_stage(self) -> Iterator[Folder]:
        """Yield a new staging directory that is deleted if the block succeeds and kept for recovery if it fails."""
        staging_dir = self / uuid.uuid4().hex
        yield staging_dir
        self._file_system.delete(staging_dir._hadoop_path, True)

    def unfinished_stages(self) -> list[Folder]:
        """Return the staging directories left by interrupted jobs: those marked ``_COMPLETE`` but not ``_OBSOLETE``."""
        staging_dirs = (self / name for name in self.names())
        return [
            path
            for path in staging_dirs
            if (path / "_COMPLETE").exists() and not (path / "_OBSOLETE").exists()
        ]
