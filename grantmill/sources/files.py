"""File listing and metadata file helpers for any Hadoop-compatible file system."""

import hashlib
import io
import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any, BinaryIO, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries that Spark and this library write to an output directory.
_JOB_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


class DataFile(NamedTuple):
    uri: str
    size: int
    modified: int


class _JavaStream(io.RawIOBase):
    def __init__(self, stream: Any):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list files at ``path`` in name order, skipping marker and checksum files."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        raise FileNotFoundError(f"{path} does not exist")
    data_files = []
    stack = [file_system.getFileStatus(jvm_path)]
    while stack:
        status = stack.pop()
        if status.isDirectory():
            children = file_system.listStatus(status.getPath())
            stack += [
                child for child in children if child.getPath().getName()[0] not in "._"
            ]
        else:
            uri = status.getPath().toString()
            data_files.append(
                DataFile(uri, status.getLen(), status.getModificationTime())
            )
    return sorted(data_files)


@contextmanager
def open_start(spark: SparkSession, uri: str) -> Iterator[BinaryIO]:
    """Open a stream to peek at the start of a file, decompressed as in Spark's text source."""
    _, jvm_path = hadoop_path(spark, uri)
    codecs = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    try:
        with closing(
            codecs.createInputStream(spark._jsc.hadoopConfiguration(), jvm_path)
        ) as stream:
            yield io.BufferedReader(_JavaStream(stream))
    except Py4JJavaError as error:
        raise OSError(f"{uri}: {error.java_exception}") from error


def fingerprint(spark: SparkSession, paths: Iterable[str], *options: Any) -> str:
    """Hash ``options`` and the URI, size and modification time of each data file in ``paths``."""
    listings = [list_data_files(spark, path) for path in sorted(set(paths))]
    return hashlib.sha256(json.dumps([listings, options]).encode()).hexdigest()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer that may replace an earlier output at ``path``, but nothing else that is there."""
    spark = df.sparkSession
    file_system, jvm_path = hadoop_path(spark, path)
    if file_system.exists(jvm_path):
        _, pattern = hadoop_path(spark, f"{escape_glob(path)}/{_JOB_OUTPUT_GLOB}")
        if len(file_system.listStatus(jvm_path)) > len(
            file_system.globStatus(pattern) or []
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )
    return df.write.mode("overwrite")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. The write is atomic only if the file is new."""
    file_system, jvm_path = hadoop_path(spark, path)
    is_new = not file_system.exists(jvm_path)
    write_path = jvm_path.suffix(".draft") if is_new else jvm_path
    stream = file_system.create(write_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, jvm_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing, or an empty dict if it is truncated."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
