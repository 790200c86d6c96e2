"""Lightweight metadata operations for any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file if it does not exist. Readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    fs.rename(temp_path, hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def count_sequential_paths(spark: SparkSession, path_fn: Callable[[int], str]) -> int:
    """Count paths numbered from 0 without gaps, using binary search to avoid a listing."""
    bound = 1
    while exists(spark, path_fn(bound)):
        bound *= 2
    return bisect_left(
        range(bound), True, key=lambda index: not exists(spark, path_fn(index))
    )


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def to_glob_pattern(path: str) -> str:
    """Convert `path` to a glob so a file stream can read one file or a not-yet-created folder."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"
