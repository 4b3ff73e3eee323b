"""Helpers for small metadata files on any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def _to_arrow_uri(uri: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", uri)


def open_file(path: str) -> pa.NativeFile:
    """Open a file by the path Spark reports for it. Needs no SparkSession, so it can run on executors."""
    filesystem, file_path = fs.FileSystem.from_uri(
        _to_arrow_uri(quote(path, safe="/:@"))
    )
    return filesystem.open_input_file(file_path)


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the URI that executors use to access this location through ``pyarrow.fs``."""
        return _to_arrow_uri(self._path.toUri().toASCIIString())

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(f"{self} was written by another job")

    def move_to(self, target: Location) -> None:
        """Move this file or directory within the same file system. ``target`` must not exist."""
        self._system.mkdirs(target._path.getParent())
        if self._system.exists(target._path) or not self._system.rename(
            self._path, target._path
        ):
            raise OSError(f"{self} could not be moved to {target}")

    @contextmanager
    def drafts(self) -> Iterator[Location]:
        """Create a hidden staging subdirectory and delete it on exit."""
        staging_dir = self / f".drafts-{uuid.uuid4().hex}"
        self._system.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)
