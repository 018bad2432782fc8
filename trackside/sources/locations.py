"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from trackside.errors import StorageError


class Location:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def matching(self, pattern: str) -> list[Location]:
        """List the entries in this directory that match a glob pattern."""
        return [self / status.getPath().getName() for status in self._matches(pattern)]

    def _matches(self, pattern: str) -> Sequence:
        return (
            not self.is_file() and self._files.globStatus((self / pattern)._path)
        ) or ()

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def beside(self, suffix: str) -> Location:
        """Return the hidden sibling path `.<name>.<suffix>`."""
        qualified = self._files.makeQualified(self._path)
        parent = Location(self.spark, qualified.getParent().toString())
        return parent / f".{qualified.getName()}.{suffix}"

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise StorageError(f"{self.path} cannot be moved to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically, raising if it already exists.

        On local disk and HDFS, exactly one concurrent writer succeeds. Object stores without
        atomic rename require a single writer.
        """
        temp_file = self.beside(f"{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if not self._take_over(temp_file):
                raise StorageError(f"{self.path} already exists")
        finally:
            self._files.delete(temp_file._path, False)

    def _take_over(self, temp_file: Location) -> bool:
        if not self.is_local:
            return not self.exists() and self._files.rename(temp_file._path, self._path)
        # Use a hard link, which fails if the target exists; a local rename would overwrite it.
        try:
            os.link(
                *(
                    self._files.makeQualified(f._path).toUri().getPath()
                    for f in (temp_file, self)
                )
            )
        except FileExistsError:
            return False
        return True

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        work_dir = self / f"work-{uuid4().hex}"
        self._files.mkdirs(work_dir._path)
        try:
            yield work_dir
        finally:
            self._files.delete(work_dir._path, True)
