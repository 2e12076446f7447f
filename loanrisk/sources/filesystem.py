"""Filesystem utilities backed by Hadoop, so paths resolve the same way as in ``spark.read``."""

import os
import posixpath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

DirectoryPath = str | os.PathLike


def join(directory: DirectoryPath, *segments: str) -> str:
    """Join path segments onto a directory path or URI."""
    return posixpath.join(os.fspath(directory), *segments)


def to_absolute_uri(spark: SparkSession, path: DirectoryPath) -> str:
    """Return the fully qualified URI of a path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: DirectoryPath) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_write_complete(spark: SparkSession, table_path: DirectoryPath) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, join(table_path, "_SUCCESS"))


def list_directory(spark: SparkSession, directory: DirectoryPath) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def resolve_hadoop_path(
    spark: SparkSession, path: DirectoryPath
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
