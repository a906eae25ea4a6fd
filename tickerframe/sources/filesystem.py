"""Path utilities for any file system accessible to the Spark session."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, without scheme or host."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().getPath()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified, percent-encoded URI."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """The few paths below ``folder`` that match a glob pattern; none if the folder does not exist."""
    filesystem, glob = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [match.getPath().toString() for match in filesystem.globStatus(glob) or ()]


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether an existing folder is non-empty."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return len(filesystem.listStatus(path)) > 0


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.createNewFile(path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
