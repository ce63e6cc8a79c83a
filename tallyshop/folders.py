"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Subdirectory for outputs superseded by a later run.
ARCHIVE_DIR = "_replaced"


class Folder:
    """A directory on the file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._to_path(self._location, name)

    def _new_child(self, prefix: str) -> Folder:
        child = Folder(self.spark, self.unused_path(prefix))
        child.create()
        return child

    def unused_path(self, prefix: str) -> str:
        """Generate a unique path in this directory."""
        return f"{self.path}/{prefix}-{uuid.uuid4().hex}"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self, name: str) -> int:
        """Return the recursive size of an entry in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def new_temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def staging(self) -> Iterator[StagingFolder]:
        """Yield a hidden, uniquely named staging directory and delete it when the context exits."""
        child = StagingFolder(self.spark, self._new_child("_staging").path)
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The target must not exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small binary file. The target must not exist."""
        temp_path = self.unused_path("_draft")
        stream = self._files.create(self._to_path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Atomically move ``source`` here from the same file system. The target must not exist."""
        target = self._entry(name)
        if self._files.exists(target) or not self._files.rename(
            self._to_path(source), target
        ):
            raise FileExistsError(f"Cannot move {source} to {self.path}/{name}.")

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a hidden staging path whose outputs replace the existing ones on success.

        A failed run leaves all existing outputs in place.
        """
        with self.staging() as staging:
            yield staging.path
            for name in staging.names():
                staging.publish(name, self, name)

    def archive(self, name: str) -> None:
        """Move the output ``name`` to ``ARCHIVE_DIR`` if it exists.

        This lets a rerun replace an output without deleting data in a user-supplied directory.
        """
        if self._files.exists(self._entry(name)):
            archive_dir = Folder(self.spark, f"{self.path}/{ARCHIVE_DIR}")._new_child(
                name
            )
            archive_dir.move_in(f"{self.path}/{name}", name)


class StagingFolder(Folder):
    """A directory holding the current run's unpublished outputs."""

    def publish(self, staged_name: str, target: Folder, name: str) -> None:
        """Move a staged entry to ``target`` as ``name``, archiving any previous version."""
        # Delete the local checksum file, or Spark would reject the output after a manual edit.
        self._files.delete(self._entry(f".{staged_name}.crc"), False)
        target.archive(name)
        target.move_in(f"{self.path}/{staged_name}", name)
