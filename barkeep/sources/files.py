"""Small files and folder names on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, in order; none if its folder doesn't exist."""
    path, fs = _file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """The last of the :func:`matching_paths`, without fetching the others."""
    path, fs = _file_system(spark, pattern)
    found = fs.globStatus(path)  # sorted by name
    return found[len(found) - 1].getPath().toString() if found else None


def read_lines(spark: SparkSession, path: str) -> list[str]:
    hadoop_path, fs = _file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def publish_lines(spark: SparkSession, lines: list[str], path: str) -> None:
    """Write a text file that appears under its name only when it is complete; fails if the name is taken."""
    target, fs = _file_system(spark, path)
    draft, _ = _file_system(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write("\n".join(lines).encode())
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by another job")
