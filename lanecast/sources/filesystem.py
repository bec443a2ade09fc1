"""File utilities for any Hadoop-compatible filesystem: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import col, struct, unix_micros, xxhash64


def join(folder: str, *names: str) -> str:
    """Join path segments, leaving a URI's scheme intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sort_key() -> Column:
    """Return a sort key of each row's source file: modification time in microseconds, then path."""
    modified_at = unix_micros("_metadata.file_modification_time")
    return struct(
        modified_at.alias("written"), col("_metadata.file_path").alias("path")
    )


def describe_files(spark: SparkSession, uris: Sequence[str]) -> list[Row]:
    """Return each file's `age`, `size` and a `hash` of both, oldest first, from metadata only."""
    if not uris:
        return []
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    files_df = spark.read.format("binaryFile").load(escaped_paths)
    files_df = files_df.select(
        file_sort_key().alias("age"), col("length").alias("size")
    )
    return sorted(files_df.withColumn("hash", xxhash64("age", "size")).collect())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise `FileExistsError` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


class ManagedFolder:
    """A folder with a unique, random name. It is the only kind of path this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid4().hex}")
        self._storage, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
