"""Executor-side binary file I/O for formats that have no Spark data source."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallywatch.sources.folders import FileSystemClient

BUFFER_BYTES = 1 << 20
ARROW_SCHEMES = {"s3a": "s3"}


def resolve_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since tasks don't know Spark's default filesystem or working directory."""
    return FileSystemClient(spark, folder).qualified(folder)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must not already exist, and return its fully qualified path."""
    fs_client = FileSystemClient(spark, folder)
    if fs_client.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    fs_client.make(folder)
    return resolve_path(spark, folder)


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort by partition id, then by ``file_index``."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}{suffix}"


@contextmanager
def writing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success.

    A retried task overwrites its earlier output. A killed task leaves only a hidden temporary file.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a buffered stream of a file's raw bytes, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    )
    return filesystem, root.rstrip("/") + path
