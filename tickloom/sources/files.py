"""Utilities for folders and small files on any Spark-supported filesystem.

Tables delete files only through `delete_owned_path`, which rejects paths that this process
didn't create.
"""

import time
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_paths: set[str] = set()
_delete_requested_at: dict[str, float] = {}


def allocate_path(parent: str, label: str) -> str:
    """Generate a unique path under `parent` and register it as owned so it can be deleted later."""
    location = f"{parent}/{label}-{uuid.uuid4().hex}"
    _owned_paths.add(location)
    return location


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    file_system, path = _resolve_hadoop_path(spark, allocate_path(parent, label))
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def register_owned_paths(folder: str, paths: Iterable[str]) -> None:
    """If this process owns `folder`, register the given paths under it for individual deletion."""
    if folder in _owned_paths:
        _owned_paths.update(path for path in paths if path.startswith(f"{folder}/"))


def list_owned_paths(folder: str) -> list[str]:
    """List the relative paths under `folder` that this process owns and has not yet deleted."""
    prefix = f"{folder}/"
    return sorted(
        path.removeprefix(prefix)
        for path in _owned_paths.copy()
        if path.startswith(prefix)
    )


def delete_owned_path(spark: SparkSession, location: str, grace_s: float = 0) -> None:
    """Delete an owned file or folder if `grace_s` seconds have passed since the first request."""
    _require_owned(location)
    now = time.monotonic()
    if now - _delete_requested_at.setdefault(location, now) >= grace_s:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)
        _owned_paths.remove(location)
        del _delete_requested_at[location]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_local_path(spark: SparkSession, location: str) -> bool:
    """Return whether the path is on the local filesystem rather than HDFS or an object store."""
    file_system, _ = _resolve_hadoop_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small text file, raising FileExistsError if it already exists."""
    location = f"{folder}/{name}"
    temp_location = allocate_path(folder, "_draft")
    file_system, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(spark, temp_location)
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(location)
        _owned_paths.add(location)
    finally:
        delete_owned_path(spark, temp_location)


def move_staged_files(
    spark: SparkSession, folder: str, names: Iterable[str], target: str, first_ms: int
) -> None:
    """Move files from an owned folder to `target`, setting mtimes 1 ms apart from `first_ms`."""
    _require_owned(folder)
    file_system, source_dir = _resolve_hadoop_path(spark, folder)
    _, target_dir = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_dir)
    for mtime_ms, name in enumerate(names, first_ms):
        path = source_dir.suffix(f"/{name}")
        file_system.setTimes(path, mtime_ms, -1)
        if not file_system.rename(path, target_dir.suffix(f"/{name}")):
            raise OSError(f"{name} couldn't be moved to {target}")


def _require_owned(location: str) -> None:
    if location not in _owned_paths:
        raise ValueError(f"{location} wasn't made by this process")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
