"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str, fs=None):
        self.location = location
        self.name = location.rstrip("/").rpartition("/")[2]
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = fs or self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}", self._system)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> Iterator[str]:
        """Yield a directory's entry names, a file's own name, or nothing if the path is missing."""
        if self.exists():
            for entry in self._system.listStatus(self._path):
                yield entry.getPath().getName()

    def data_names(self) -> Iterator[str]:
        """Yield entry names, excluding hidden ones that Spark's file readers skip."""
        return (name for name in self.names() if not name.startswith(("_", ".")))

    def data_entries(self) -> list[SharedPath]:
        return [self.child(name) for name in sorted(self.data_names())]

    def holds_data(self) -> bool:
        return any(self.data_names())

    def write_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, per the file system's clock."""
        entries = self._system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def version(self) -> str:
        """Return a hash that changes when a file is rewritten or a directory's listing changes.

        The listing is transferred from the JVM as a single string, regardless of its size.
        """
        jvm = self._spark._jvm
        status = self._system.getFileStatus(self._path)
        entries = self._system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        paths_str = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        listing = sorted(paths_str[1:-1].split(","))
        file_stats = status.isFile() and (status.getModificationTime(), status.getLen())
        return hashlib.blake2b(
            repr((listing, file_stats)).encode(), digest_size=12
        ).hexdigest()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file, or update its modification time."""
        self.overwrite_text("")

    def overwrite_text(self, text: str) -> None:
        """Overwrite a small file in place. Not atomic: a crash can leave it truncated."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def overwrite_with(self, source: SharedPath) -> None:
        """Copy a small file over this one. Not atomic: a crash can leave it truncated."""
        with (
            closing(source._system.open(source._path)) as input_stream,
            closing(self._system.create(self._path, True)) as output_stream,
        ):
            input_stream.transferTo(output_stream)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        self._system.rename(temp_path, self._path)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            io_utils = getattr(self._spark._jvm, "org.apache.commons.io.IOUtils")
            return io_utils.toString(stream, "UTF-8")

    def move_to(self, target: SharedPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")


class OwnedPath(SharedPath):
    """A uniquely named path generated by this run. Only these paths support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
