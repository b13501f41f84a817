"""Helpers for reading and writing binary files directly from tasks, on a file system shared by all executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from martspark.sources.folders import Folder


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each non-empty file under ``folder`` that matches the glob ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def create_output_folder(spark: SparkSession, folder: str) -> None:
    """Create an output folder. Raise if it already contains files, so output from different runs is never mixed."""
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.add_text("_STARTED", "")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def published_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites the previous attempt's output."""
    file_system, fs_path = _resolve_path(path)
    folder, name = posixpath.split(fs_path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or a Hadoop path, which unlike a URI is not percent-encoded."""
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )
