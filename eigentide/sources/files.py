"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, path), (_, new_path) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, new_location)
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise FileExistsError(new_location)


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified URI. The directory must not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toString()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a file atomically. If it already exists, leave it unchanged and return False."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not fs.exists(path) and fs.rename(temp_path, path)
