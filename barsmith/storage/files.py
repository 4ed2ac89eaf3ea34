"""Utilities for listing, opening and moving files on any file system that Spark supports."""

from __future__ import annotations

import io
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()

# A larger JVM response takes two packets, and the second is delayed ~40 ms waiting on the first.
_BYTES_PER_CALL = 5000


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless already set in the session.

    By default Spark starts a task for each path, which takes longer than the listing itself.
    """
    with _LISTING_LOCK:
        if spark.conf.get(_LISTING_TASKS, None) is not None:
            yield
            return
        spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_TASKS)


def is_in_first_file(scan: DataFrame) -> Column:
    """Return a predicate matching rows from the first file in each scanned directory.

    Spark uses this predicate for file pruning, so non-matching files are never opened.
    """
    files = sorted(path.split("/")[-2:] for path in scan.inputFiles())
    if not files:
        return lit(False)
    first_file_by_dir = {
        directory: f"{directory}/{name}" for directory, name in reversed(files)
    }
    return substring_index("_metadata.file_path", "/", -2).isin(
        *first_file_by_dir.values()
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Folder.path` to a PyArrow file system and path for use in Python tasks."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class Folder:
    """A directory on a Hadoop-compatible file system, with contents addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified_path = self._system.makeQualified(root)
        self.path: str = qualified_path.toString()
        self.uri: str = self._hadoop_path(self.path).toUri().toString().rstrip("/")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the entries that match a glob pattern such as `day=*`."""
        full_pattern = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return sorted(
            self._name_of(status)
            for status in self._system.globStatus(full_pattern) or []
        )

    def files(self, subdir: str = "") -> list[str]:
        """Recursively list all files in this directory, or in `subdir` if given."""
        if not self.exists(subdir):
            raise FileNotFoundError(f"{self.path}/{subdir}")
        file_names = []
        pending_dirs = [self._locate(subdir)]
        while pending_dirs:
            for status in self._system.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    file_names.append(self._name_of(status))
        return sorted(file_names)

    def open(self, name: str) -> io.RawIOBase:
        return _HadoopInput(self._system.open(self._locate(name)))

    def read_text(self, name: str) -> str:
        with self.open(name) as stream:
            return stream.read().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to an unused path. A missing source counts as already moved."""
        source = self._locate(name)
        target = self._locate(new_name)
        if not self._system.exists(source):
            return
        if not self._system.exists(parent := target.getParent()):
            self._system.mkdirs(parent)
        moved = not self._system.exists(target) and self._system.rename(source, target)
        if not moved and self._system.exists(source):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        return name

    def delete(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths that the caller created."""
        self._system.delete(self._locate(name), True)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its full path and delete it on exit."""
        name = self.new_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self.delete(name)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _name_of(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]


class _HadoopInput(io.RawIOBase):
    """A Python file-like wrapper around a Hadoop input stream."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(min(len(buffer), _BYTES_PER_CALL))
        buffer[: len(data)] = data
        return len(data)

    def peek(self, size: int) -> bytes:
        position = self._stream.getPos()
        data = self._stream.readNBytes(size)
        self._stream.seek(position)
        return bytes(data)

    def readall(self) -> bytes:
        return bytes(self._stream.readAllBytes())

    def close(self) -> None:
        self._stream.close()
        super().close()
