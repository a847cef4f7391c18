"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage that Spark supports."""

from __future__ import annotations

import uuid
from datetime import date
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute OS path, or None if the path is not on the local file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the Hive-style ``column=VALUE`` partitions under ``path``."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_names(spark, path)
        if name.startswith(f"{column}=")
    ]


def list_partition_dates(spark: SparkSession, path: str, column: str) -> set[date]:
    return set(map(date.fromisoformat, list_partition_values(spark, path, column)))


class ManagedFolder:
    """A uniquely named folder created by this process, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        make_folder(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


class ManagedFile:
    """A small, uniquely named file created by this process, and therefore safe for it to overwrite."""

    def __init__(
        self, spark: SparkSession, folder: str, label: str, extension: str
    ) -> None:
        name = f"{label}-{uuid.uuid4().hex}.{extension}"
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{folder}/{name}"
        )
        _, self._draft = _resolve_hadoop_path(spark, f"{folder}/.{name}")

    def write(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        stream = self._file_system.create(self._draft, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.rename(self._draft, self._location):
            return
        # On HDFS, rename fails if the destination already exists.
        self._file_system.delete(self._location, False)
        if not self._file_system.rename(self._draft, self._location):
            raise OSError(f"cannot write {self._location}")
