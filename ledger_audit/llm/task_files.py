"""Helpers for writing files directly from tasks, in formats that Spark has no writer for.

Each run writes to its own directory and then publishes a manifest of its files. Readers use the manifest, so
they see the latest complete run, and task retries and reruns cannot introduce duplicate files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from ledger_audit.sources.files import Location


def new_run_folder(spark: SparkSession, path: str) -> str:
    """Return a unique directory URI for one run's files under the output ``path``."""
    return (Location(spark, path) / f"files/{uuid.uuid4().hex[:12]}").uri()


def task_file_uri(folder_uri: str, suffix: str) -> str:
    """Return the current task's output URI. File names sort in partition order and are stable across retries."""
    return f"{folder_uri}/part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is moved to ``uri`` once the write succeeds."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is local."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
