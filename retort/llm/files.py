"""Files that tasks write and read themselves, in any store that pyarrow knows (file, hdfs, s3, gs)."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create(folder: str, suffix: str) -> tuple[str, int, pa.NativeFile]:
    """A new file for this task: its name, the partition's number and the open stream.

    The name is never used twice, so an attempt that failed leaves a file nobody refers to.
    """
    part = TaskContext.get().partitionId()
    name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return name, part, store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Random access to one file; a local file is mapped, not copied."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return store.open_input_file(f"{path}/{name}")
