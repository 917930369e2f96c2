"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return the Hadoop Path class and configuration. Cached because the lookup is slower than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def join(base_path: str, *names: str) -> str:
    return "/".join([base_path.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, since the catalog would resolve a relative path differently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique path under `parent` and mark it as owned by this run, and therefore safe to delete."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")
    _made_in_this_run.add(path)
    return path


def _is_owned_by_run(path: str) -> bool:
    parent, _, name = path.rpartition("/")
    return path in _made_in_this_run or (parent in _made_in_this_run and name != "..")


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory returned by `new_folder_path`, or one of its direct children. Other paths are ignored."""
    if not _is_owned_by_run(path):
        return False
    _made_in_this_run.discard(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.delete(hadoop_path, True)


def new_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    path = new_folder_path(qualify_path(spark, parent), prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List subdirectory names, excluding those Spark treats as hidden. Return an empty list if `path` is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_parquet_files(spark: SparkSession, path: str) -> list[str]:
    """List the Parquet files in `path` and its partition directories, as relative paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    parquet_files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if "=" in name and status.isDirectory():
            parquet_files += (
                join(name, file) for file in list_parquet_files(spark, join(path, name))
            )
        elif name.endswith(".parquet"):
            parquet_files.append(name)
    return parquet_files


def parquet_usage(spark: SparkSession, path: str, prefix: str = "") -> tuple[int, int]:
    """Return the count and total size in bytes of the Parquet files in `path` whose names start with `prefix`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    sizes = [
        status.getLen()
        for status in fs.globStatus(hadoop_path.suffix(f"/{prefix}*.parquet"))
    ]
    return len(sizes), sum(sizes)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. `path` must not already exist."""
    parent, _, name = path.rpartition("/")
    temp_path = join(parent, f"_{name}.{uuid.uuid4().hex}.draft")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)
