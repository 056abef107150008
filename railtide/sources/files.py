"""Helpers for listing, moving and small JSON file I/O on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def replace_with_backup(spark: SparkSession, new: str, path: str, kept: str) -> None:
    """Move ``new`` to ``path``, first backing up any existing file or directory to ``kept``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        move(spark, path, kept)
    move(spark, new, path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` starting with ``prefix``, or [] if it is missing."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def signature(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when the file or directory is rewritten."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getPath().toString()} {status.getModificationTime()} "
        f"{summary.getFileCount()} {summary.getLength()}"
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
