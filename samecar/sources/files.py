"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_files_recursive(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the files under `directory` as sorted relative paths."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    prefix = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    file_iterator = file_system.listFiles(hadoop_path, True)
    paths = []
    while file_iterator.hasNext():
        paths.append(
            file_iterator.next().getPath().toUri().getPath().removeprefix(prefix)
        )
    return sorted(paths)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file from `source` to `target`."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent`. Only the new directory is deleted when the application exits."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write of zstd Parquet to `path` has started but not completed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isDirectory(hadoop_path) or is_write_complete(spark, path):
        return False
    return bool(
        _glob_status(spark, f"{escape_glob(path)}/{{_temporary,part-*.zstd.parquet}}")
    )


def get_last_write_time(spark: SparkSession, directory: str) -> int:
    """Return the latest `_SUCCESS` time in `directory` or its direct subdirectories, in epoch ms, or 0 if none."""
    markers = _glob_status(spark, f"{escape_glob(directory)}/{{_SUCCESS,*/_SUCCESS}}")
    return max((marker.getModificationTime() for marker in markers), default=0)


def list_completed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that have a `_SUCCESS` marker."""
    markers = _glob_status(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _glob_status(spark: SparkSession, pattern: str) -> list:
    file_system, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_pattern) or []
