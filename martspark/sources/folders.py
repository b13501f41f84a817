"""Read and write small text files on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """An append-only directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.holds("")

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in the directory or a subdirectory, excluding hidden entries."""
        if not self.holds(subdir):
            return []
        statuses = self._file_system.listStatus(self._at(subdir))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
        parent, _, filename = name.rpartition("/")
        temp_path = self._at(f"{parent}/.{filename}.{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
