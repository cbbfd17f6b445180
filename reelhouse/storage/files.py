"""Hadoop FileSystem helpers for marker files, small text files and directory listings."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return each path matching a glob pattern as a list of components relative to `folder`."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return [path.split("/")[-1 - pattern.count("/") :] for path in matches]


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the basename of each path under `folder` that matches a glob pattern."""
    return [parts[-1] for parts in glob_paths(spark, folder, pattern)]


def is_folder_without_data(spark: SparkSession, path: str) -> bool:
    """Check if `path` is a folder with no data files, as left by a running or failed overwrite."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return False
    return True
