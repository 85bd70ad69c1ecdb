"""Helpers for small metadata files on any Hadoop filesystem that Spark is configured to access."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to its Hadoop filesystem and path."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def list_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the immediate subdirectories."""
    filesystem, path = hadoop_path(spark, directory)
    return [
        status.getPath().getName()
        for status in filesystem.listStatus(path)
        if status.isDirectory()
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory; fail if the target already exists."""
    filesystem, path = hadoop_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(f"can't move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write; fail if it already exists."""
    filesystem, path = hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"another writer has published {location}")
